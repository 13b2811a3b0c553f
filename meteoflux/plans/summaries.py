"""Small daily summaries per device, from which percentiles of any long period are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.session import new_output_path
from meteoflux.sources.tables import read_archive

PERIOD_DAYS = (7, 30, 90, 365, 730, 1095)
PERCENTILES = (5, 50, 95)
#: Accuracy of the stored sketches: ranks to about 0.7 % of the readings, distinct times to about 0.8 %.
_RANK_K, _TIMES_LOG2 = 400, 14
SUMMARY_SCHEMA = "device_id STRING, n BIGINT, times BINARY, temperature BINARY, humidity BINARY, day DATE"


def summarise_days(readings: DataFrame) -> DataFrame:
    """One row per device and UTC day: ``n`` readings, and mergeable sketches of their times and measures.  Readings without a time are left out."""
    return readings.filter(F.col("ts").isNotNull()).groupBy("device_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.unix_micros("ts"), F.lit(_TIMES_LOG2)).alias("times"),
        F.kll_sketch_agg_double("temperature_c", F.lit(_RANK_K)).alias("temperature"),
        F.kll_sketch_agg_double("humidity_pct", F.lit(_RANK_K)).alias("humidity"))


def store_day_summaries(readings: DataFrame, path: str) -> None:
    """Write the summaries of the days in ``readings``, which must hold those days whole.  Other stored days stay as they are."""
    days = summarise_days(readings).hint("rebalance", "day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def period_percentiles(summaries: DataFrame, end: str | None = None, periods: Sequence[int] = PERIOD_DAYS) -> DataFrame:
    """Readings, distinct times and percentiles per device over the last days before ``end``, from day summaries alone.

    ``end`` is a UTC date, by default the day after the last one stored.  ``n``
    is exact; the other values are within the sketches' accuracy, and every
    percentile is a value that occurs.
    """
    last = F.lit(end).cast("date") if end else F.lit(summaries.agg(F.date_add(F.max("day"), 1)).first()[0]).cast("date")
    recent = summaries.filter((F.col("day") < last) & (F.col("day") >= F.date_sub(last, max(periods))))
    held = F.filter(F.array(*[F.lit(p) for p in periods]), lambda p: F.datediff(last, "day") <= p)
    merged = recent.withColumn("period_days", F.explode(held)).groupBy("device_id", "period_days").agg(
        F.sum("n").alias("n"), F.hll_union_agg("times").alias("times"),
        F.kll_merge_agg_double("temperature").alias("temperature"), F.kll_merge_agg_double("humidity").alias("humidity"))
    ranks = [F.kll_sketch_get_quantile_double(sketch, F.lit(p / 100)).alias(f"{name}_p{p:02d}")
             for name, sketch in (("temp", "temperature"), ("humidity", "humidity")) for p in PERCENTILES]
    return merged.select("device_id", "period_days", "n", F.hll_sketch_estimate("times").alias("n_timestamps"), *ranks)


def stored_period_percentiles(spark: SparkSession, tables_dir: str, end: str | None = None, summaries_path: str | None = None) -> DataFrame:
    """Summarise the stored readings by day, then give each device's percentiles over a week up to three years."""
    path = summaries_path or new_output_path(spark, "day_summaries")
    store_day_summaries(read_archive(spark, tables_dir), path)
    return period_percentiles(spark.read.schema(SUMMARY_SCHEMA).parquet(path), end)
