"""Quality rules whose thresholds adapt to each language and source through mergeable quantile sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.tables import SPACES, WORD, let, read_corpus_table, refuse_clashes
from meteoflux.session import materialize

#: Measures judged against the rest of a document's group, with the least distance from the group's median
#: that counts as unusual, so that a group of near-equal documents keeps all of them.
MEASURES = {"symbol_share": 0.05, "dup_line_share": 0.5, "repeat_share": 0.5}
#: A value this many times the spread (median to upper quartile) above the median is unusual.
SPREADS = 8.0


def _repeated(words: Column) -> Column:
    """Words in three-word windows that occur twice or more: equal windows are neighbours once sorted."""
    hashes = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    windows = F.sort_array(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))))
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    again = lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))), lambda x: x["i"]))
    # a window covers three words, less what the next one covers again
    covered = lambda at: F.aggregate(at, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")), lambda s, i: F.struct(
        i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"])
    return let(windows, lambda s: covered(again(s)))


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.  Null has none."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(WORD)))
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated(w).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines")))


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every measure for each language and source.

    Each group's values are summed up in one quantile sketch per measure, merged
    from those of its tasks.  Groups of any size follow their own values only: a
    small source of code or tables is as usual in itself as a large one.
    """
    groups = measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    at = lambda m, q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
    fence = lambda m: at(m, 0.5) + F.greatest(F.lit(MEASURES[m]), SPREADS * (at(m, 0.75) - at(m, 0.5)))
    return groups.select("lang", "source", F.struct(*[fence(m).alias(m) for m in MEASURES]).alias("limits"))


def judge_quality(df: DataFrame, keys: list[str]) -> DataFrame:
    """Measures and verdict of every document in ``df`` (text, lang, source), carrying the columns ``keys``.

    ``base_failed``: under 50 words, or over half of them in repeated windows.
    ``kept``: false if so, or if a measure lies above the limit of its group.
    Null languages and sources are groups like any other; empty texts fail.
    Keys with names of the measures or verdicts are refused.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    refuse_clashes(df.select(*keys), [*counts, *MEASURES, "lang", "source", "m", "limits", "base_failed", "kept"])
    measured = df.select(*keys, "lang", "source", text_measures(F.col("text")).alias("m"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    measured = materialize(df.sparkSession, measured.select(*keys, "lang", "source", "m.*"), "quality_measures").withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    limits = adaptive_limits(measured).select(F.col("lang").alias("_l"), F.col("source").alias("_s"), "limits")
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s")), "left").drop("_l", "_s")
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & (F.col(m) <= F.col(f"limits.{m}"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & usual)


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line statistics of every document and whether the quality rules keep it."""
    judged = judge_quality(read_corpus_table(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
