"""Exports of stored readings: the dashboard index layout and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.operators.enrich import enrich
from meteoflux.session import new_output_path
from meteoflux.functions.timeparse import format_ts
from meteoflux.sources.messages import encode_messages, write_topic
from meteoflux.sources.sinks import append_table, read_back
from meteoflux.sources.tables import read_archive

# The dashboard index's nine fields, with reading_id carried for identity.
INDEX_SCHEMA = (
    "reading_id BIGINT, Timestamp STRING, Temperature_Celsius FLOAT, Relative_Humidity FLOAT, "
    "temp_bin INT, month INT, day INT, year INT, season STRING, day_night STRING"
)
MESSAGE_FILE_SCHEMA = "reading_id BIGINT, key STRING, value STRING"


def conform_to_index(enriched: DataFrame) -> DataFrame:
    """Project enriched readings onto the index layout: text time, single-precision measures."""
    return enriched.select(
        "reading_id",
        format_ts(F.col("ts")).alias("Timestamp"),
        F.col("temperature_c").cast("float").alias("Temperature_Celsius"),
        F.col("humidity_pct").cast("float").alias("Relative_Humidity"),
        F.col("temp_bin").cast("int").alias("temp_bin"),
        "month",
        "day",
        "year",
        "season",
        "day_night",
    )


def index_export(spark: SparkSession, tables_dir: str, index_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write enriched readings in the index layout, creating the target if absent.

    Appends to ``index_path`` (a fresh folder under the session's checkpoint
    folder by default) and returns what the index holds afterwards.
    """
    path = index_path or new_output_path(spark, "index_export")
    readings = read_archive(spark, tables_dir).select("reading_id", "ts", "temperature_c", "humidity_pct")
    append_table(conform_to_index(enrich(readings)), path, fmt)
    return read_back(spark, path, INDEX_SCHEMA, fmt)


def message_publish(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Encode every stored reading as a keyed JSON message and write them as JSON lines."""
    path = topic_path or new_output_path(spark, "message_publish")
    readings = read_archive(spark, tables_dir).select("reading_id", "device_id", "ts", "temperature_c", "humidity_pct")
    messages = encode_messages(readings).select("reading_id", "key", "value")
    write_topic(messages, path, "json")
    return read_back(spark, path, MESSAGE_FILE_SCHEMA, "json")
