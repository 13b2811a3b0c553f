"""Readings lost between collection, the message topic and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.plans.ingest import both_feeds
from meteoflux.plans.topic import classified_messages
from meteoflux.sources.tables import API_RESPONSES, HISTORY_LINES, read_archive, read_table

STAGES = ("collected", "published", "stored")


def delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: readings collected, published and stored, and how many did not reach the next stage.

    A reading is a device and a whole second; repeated rows count once, and
    rows without a time or with a reject reason do not count.  They are dropped
    after the aggregation, since a filter on parsed columns would repeat the parse.
    """
    collected = both_feeds(*(read_table(spark, tables_dir, name, spread=True) for name in (HISTORY_LINES, API_RESPONSES)))
    published = classified_messages(spark, tables_dir).withColumn("device_id", F.col("key"))
    stored = read_archive(spark, tables_dir).withColumn("reject_reason", F.lit(None).cast("string"))
    rows = None
    for stage, df in zip(STAGES, (collected, published, stored)):
        counts = F.col("reject_reason").isNull() & F.col("ts").isNotNull()
        part = df.select("device_id", F.date_trunc("second", "ts").alias("second"), F.when(counts, F.lit(stage)).alias("stage"))
        rows = part if rows is None else rows.unionByName(part)
    reached = [F.coalesce(F.bool_or(F.col("stage") == s), F.lit(False)).alias(s) for s in STAGES]
    readings = rows.groupBy("device_id", "second").agg(*reached)
    days = readings.groupBy("device_id", F.to_date("second").alias("day")).agg(
        *[F.count_if(s).alias(f"n_{s}") for s in STAGES],
        F.count_if(F.col("collected") & ~F.col("published")).alias("n_unpublished"),
        F.count_if(F.col("published") & ~F.col("stored")).alias("n_unstored"),
    )
    return days.filter("n_collected + n_published + n_stored > 0")
