"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns where each piece of text lies in
the packed sequences.  ``run`` writes every stage's result to the shared folder
and reads it back, so a lost executor never costs more than the stage in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.near_copies import near_copy_classes
from meteoflux.llm.packing import pack_document_rows
from meteoflux.llm.quality_model import GOOD, score_texts, train_quality_network
from meteoflux.llm.quality_rules import judge_quality
from meteoflux.llm.repeated_passages import remove_repeats
from meteoflux.llm.tables import read_corpus_table
from meteoflux.session import materialize, new_output_path


def good_by_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, trained on the labelled ones, finds good."""
    network = train_quality_network(docs, read_corpus_table(spark, sf_dir, "labels"))
    return score_texts(docs, "text", network).filter(F.col("score") >= GOOD).drop("score")


def good_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word and line rules of their language and source.  Equal rows share one verdict."""
    numbered = docs.withColumn("_row", F.xxhash64("doc_id", "lang", "source", "text"))
    kept = judge_quality(numbered, ["_row"]).filter("kept").select("_row").distinct()
    return numbered.join(kept, "_row", "left_semi").drop("_row")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each class of near copies, one row: the smallest id, null ids last.  Rows equal in all columns are copies too."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    named = docs.withColumn("_row", row)
    classes = near_copy_classes(named, "_row", "text").filter(F.col("_row") == F.col("component_id"))
    first = materialize(spark, classes.groupBy(F.col("_row").alias("_first")).agg(F.count("*").alias("_n")), "first_copies")
    kept = named.join(first, F.col("_row") == F.col("_first"))
    # only rows that came several times are shuffled to leave one of them
    return kept.filter("_n = 1").unionAll(kept.filter("_n > 1").dropDuplicates(["_row"])).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur twice or more; a character cut in two goes as a whole."""
    cut = remove_repeats(docs, "text", whole_characters=True)
    return cut.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 1024 tokens."""
    return pack_document_rows(docs)


STAGES = [
    ("quality classifier", good_by_model),
    ("quality rules", good_by_rules),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = new_output_path(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
