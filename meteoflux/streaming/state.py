"""Stateful streaming aggregates over the topic: latest reading and hourly statistics.

Both keep Spark-managed state in the checkpoint and use no watermark, so a
message arriving years late still updates its group.  Each micro-batch emits
only the groups it changed (update mode); they are written per batch id, and
the current table is each group's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflux.sources.messages import decode_messages
from meteoflux.streaming.batches import latest_per_key, merge_batches
from meteoflux.streaming.writers import batch_folder, overwrite_parquet, retrying

LATEST_SCHEMA = "key STRING, ts TIMESTAMP, temperature_c DOUBLE, humidity_pct DOUBLE"
#: After so many batches, finished ones are merged and rows that later ones replace are left behind.
MERGE_EVERY = 64
HOURLY_SCHEMA = "key STRING, hour TIMESTAMP, n BIGINT, min_temp DOUBLE, max_temp DOUBLE, median_temp DOUBLE"


def _readings(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``usable`` for those that hold a timed, valid reading.

    Unusable ones are dropped after aggregating: a filter on parsed columns would
    move below the parse and repeat it.
    """
    decoded = decode_messages(messages)
    return decoded.withColumn("usable", F.col("reject_reason").isNull() & F.col("ts").isNotNull())


def latest_by_key(messages: DataFrame) -> DataFrame:
    """Latest valid reading per key: greatest time, then temperature, then humidity."""
    best = F.max(F.when(F.col("usable"), F.struct("ts", "temperature_c", "humidity_pct"))).alias("__b")
    newest = _readings(messages).groupBy("key").agg(best).filter(F.col("__b").isNotNull())
    return newest.select("key", *[F.col(f"__b.{c}").alias(c) for c in ("ts", "temperature_c", "humidity_pct")])


def hourly_by_key(messages: DataFrame) -> DataFrame:
    """Per key and UTC hour: message count, min, max and exact median temperature."""
    temperature = F.when(F.col("usable"), F.col("temperature_c"))
    return _readings(messages).groupBy("key", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_if("usable").alias("n"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        F.median(temperature).alias("median_temp"),
    ).filter("n > 0")


def _start_updates(
    aggregate: DataFrame, keys: list[str], path: str, checkpoint: str, trigger: dict | None, attempts: int, delay_s: float
) -> StreamingQuery:
    write = retrying(overwrite_parquet(), attempts, delay_s)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_folder(path, batch_id))
        if (batch_id + 1) % MERGE_EVERY == 0:
            merge_batches(batch.sparkSession, path, batch.schema, write=write, newest_of=keys)

    return (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_latest_by_key(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        attempts: int = 5, delay_s: float = 2.0) -> StreamingQuery:
    return _start_updates(latest_by_key(messages), ["key"], path, checkpoint, trigger, attempts, delay_s)


def start_hourly_by_key(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        attempts: int = 5, delay_s: float = 2.0) -> StreamingQuery:
    return _start_updates(hourly_by_key(messages), ["key", "hour"], path, checkpoint, trigger, attempts, delay_s)


def read_latest_by_key(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_key(spark, path, LATEST_SCHEMA, ["key"])


def read_hourly_by_key(spark: SparkSession, path: str) -> DataFrame:
    return latest_per_key(spark, path, HOURLY_SCHEMA, ["key", "hour"])
