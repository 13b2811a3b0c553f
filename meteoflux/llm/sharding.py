"""Shards by jump consistent hashing: a key and a shard count decide, without a ring table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.llm.tables import read_corpus_table, refuse_clashes

#: Jumps that nearly every key needs at most; their number grows with the logarithm of the shard count.
_USUAL_JUMPS = 24


def jump_shard(key: Column, n_shards: int) -> Column:
    """The shard, 0 to ``n_shards`` - 1, of a key.

    A key's pseudo-random draws give the ascending shard counts at which it
    moves, always into the newest shard; the last such count not above
    ``n_shards`` is its place.  Appending a shard therefore moves one key in
    ``n_shards + 1``, and only into the new shard.  A null key is a key too.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    def jump(state: Column, draw: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, draw), 33) + 1) / F.lit(float(1 << 31))
        landed = F.floor((state["next"] + 1) / uniform)
        return F.when(state["next"] < n_shards, F.struct(state["next"].alias("at"), landed.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(n_shards, _USUAL_JUMPS))), start, jump)
    if n_shards > _USUAL_JUMPS:  # each jump gains a shard at least, so n_shards jumps always suffice
        none = F.array().cast("array<int>")
        left = lambda s: F.when(s["next"] < n_shards, F.sequence(F.lit(_USUAL_JUMPS + 1), F.lit(n_shards))).otherwise(none)
        usual = F.element_at(F.transform(F.array(usual), lambda s: F.aggregate(left(s), s, jump)), 1)
    return usual["at"].cast("int")


def number_rows(df: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Add ``slot``, a gapless number from 0 within each shard.

    A shard is as large as the table over the shard count, so it is numbered in
    many groups by the key's hash, each group starting where those before it
    end.  Rows with equal keys get different slots.  Other columns pass through;
    one named ``slot``, or like a column used on the way, is refused.
    """
    refuse_clashes(df, [slot, "_group", "_within", "_shard", "_of", "_start"])
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = df.withColumn("_group", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(groups)))
    sizes = grouped.groupBy(F.col(shard).alias("_shard"), F.col("_group").alias("_of")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_shard").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_shard", "_of", F.coalesce(before, F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_group").orderBy(key)) - 1
    numbered = grouped.withColumn("_within", within)
    joined = numbered.join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_of")))
    return joined.withColumn(slot, F.col("_start") + F.col("_within")).drop("_group", "_within", "_shard", "_of", "_start")


def write_shards(df: DataFrame, key: str, n_shards: int, path: str) -> None:
    """Write every row, whole, into one folder per shard (``shard=0`` and so on)."""
    sharded = df.withColumn("shard", jump_shard(F.col(key), n_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with its size and checksum, and its shard once one more is appended.

    Null texts count as empty: size 1, checksum 0.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), n_shards).alias("shard"),
        jump_shard(F.col("doc_id"), n_shards + 1).alias("grown_shard"),
    )
    return number_rows(docs, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
