"""Readers of the landed tables, one parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflux.session import prepare

ARCHIVE = "readings_archive"
DEVICES = "devices"
HISTORY_LINES = "history_lines"
API_RESPONSES = "api_responses"
MESSAGES = "sensor_messages"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows out evenly when they come in fewer partitions than the cluster runs tasks at once."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan.

    ``spread`` is for inputs that feed CPU-heavy text parsing (JSON, CSV,
    regular expressions): when the scan yields fewer splits than the cluster's
    default parallelism (a few large files, or files of one row group), rows are
    dealt round-robin over that many tasks.  A scan that already has enough
    splits is left as it is.
    """
    prepare(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread_rows(df) if spread else df


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings: reading_id, device_id, ts, temperature_c, humidity_pct, source, ingested_at."""
    return read_table(spark, tables_dir, ARCHIVE)


def read_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device registry: device_id, site_name, lat, lon, tz, model, registered_at."""
    return read_table(spark, tables_dir, DEVICES)
