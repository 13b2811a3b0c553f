"""Loading raw feeds into stored readings, so that loading them again changes nothing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions.measures import split_valid
from meteoflux.functions.timeparse import to_second
from meteoflux.plans.ingest import both_feeds
from meteoflux.session import new_output_path
from meteoflux.sources.sinks import append_missing, read_back
from meteoflux.sources.tables import API_RESPONSES, HISTORY_LINES, read_archive, read_table

#: Readings that agree in all of these are copies of one reading.
READING_KEYS = ("device_id", "ts", "temperature_c", "humidity_pct", "source")
MERGED_SCHEMA = "device_id STRING, ts TIMESTAMP, temperature_c DOUBLE, humidity_pct DOUBLE, source STRING, is_new BOOLEAN"


def merge_readings(readings: DataFrame, path: str, is_new: bool = True) -> int:
    """Add to the table at ``path`` the readings that it lacks, at the resolution of a second; returns how many."""
    rows = readings.withColumns({"ts": to_second(F.col("ts")), "is_new": F.lit(is_new)}).select(*READING_KEYS, "is_new")
    return append_missing(rows, path, READING_KEYS, by_month="ts")


def archive_feed_merge(spark: SparkSession, tables_dir: str, merged_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """One row per reading of the archive, the history lines and the API responses, however often each holds it.

    ``is_new`` marks readings that the feeds brought and the archive lacks.
    Rejected lines and responses are quarantined with a reason, once each.
    Given the same paths again, the job adds only what the feeds have gained.
    """
    merged_path = merged_path or new_output_path(spark, "merged_readings")
    quarantine_path = quarantine_path or new_output_path(spark, "merge_quarantine")
    merge_readings(read_archive(spark, tables_dir), merged_path, is_new=False)
    lines, responses = (read_table(spark, tables_dir, name, spread=True) for name in (HISTORY_LINES, API_RESPONSES))
    # stored first, or the filters below would each parse every row again
    parsed = both_feeds(lines, responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = split_valid(parsed)
        merge_readings(valid.withColumnRenamed("origin", "source"), merged_path)
        append_missing(rejected.select("origin", "source_id", "device_id", "raw", "reject_reason"), quarantine_path, ["origin", "source_id"])
    finally:
        parsed.unpersist()
    return read_back(spark, merged_path, f"{MERGED_SCHEMA}, year INT, month INT").drop("year", "month")
