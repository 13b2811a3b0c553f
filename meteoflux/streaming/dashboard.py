"""Keeping the dashboard panels current while the enrichment stream runs.

Every panel is a sum over days, or a median of values whose counts are, so one
summary row per UTC day holds all that the panels need.  After each micro-batch
only the days that it touched are summarised anew from the readings sink, however
late its readings are, and the panels are drawn from the summaries.  The panels
are written under the batch's id: a reader finds a complete set for the latest
finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflux.functions.calendar import season, temp_bin
from meteoflux.operators.buckets import interval_literal, parse_interval, time_bucket
from meteoflux.operators.enrich import with_labels
from meteoflux.operators.fill import fill_linear
from meteoflux.operators.filters import between
from meteoflux.operators.latest import latest
from meteoflux.operators.shares import share
from meteoflux.operators.topk import top_terms_other
from meteoflux.plans.dashboard import MEASURES, PANELS, current_conditions_of, temperature_day_night_share_of, temperature_humidity_grid_of
from meteoflux.streaming.batches import latest_per_key, merge_batches, read_last_batch
from meteoflux.streaming.enrichment import (
    EnrichmentSink,
    _batch_writer,
    _start,
    decoded_batch,
    read_message_readings,
)
from meteoflux.streaming.writers import batch_folder

__all__ = ["PANELS", "day_summaries", "latest_panel", "panels_of_days", "refresh_panels", "start_dashboard_refresh"]

DAY_SCHEMA = (
    "day DATE, readings ARRAY<STRUCT<day_night: STRING, temperature_c: DOUBLE, humidity_pct: DOUBLE, n: BIGINT>>, "
    "seconds ARRAY<STRUCT<temp_bucket: BIGINT, day_night: STRING, n_timestamps: BIGINT>>, "
    "grid ARRAY<STRUCT<temp_bucket: DOUBLE, humidity_bucket: DOUBLE, n_timestamps: BIGINT>>, "
    "latest STRUCT<ts: TIMESTAMP, temperature_c: DOUBLE, humidity_pct: DOUBLE>"
)


def day_summaries(readings: DataFrame) -> DataFrame:
    """One row per UTC day: how often each pair of measures occurs by day and night, distinct times per panel cell, and the latest reading."""
    timed = readings.filter(F.col("ts").isNotNull()).select(*MEASURES).withColumn("day", F.to_date("ts"))
    gathered = lambda df, name: df.groupBy("day").agg(F.collect_list(F.struct(*[c for c in df.columns if c != "day"])).alias(name))
    counts = with_labels(timed).groupBy("day", "day_night", "temperature_c", "humidity_pct").agg(F.count("*").alias("n"))
    newest = latest(timed, by=["day"]).select("day", F.struct(*MEASURES).alias("latest"))
    out = gathered(counts, "readings")
    out = out.join(gathered(temperature_day_night_share_of(timed, by=["day"]).drop("pct"), "seconds"), "day")
    return out.join(gathered(temperature_humidity_grid_of(timed, by=["day"]), "grid"), "day").join(newest, "day")


def panels_of_days(days: DataFrame, interval: str = "month") -> dict[str, DataFrame]:
    """The dashboard's ten panels from day summaries; ``interval`` is a day or a longer calendar unit."""
    if parse_interval(interval)[1] in ("hour", "minute", "second"):
        raise ValueError("summaries by day have no shorter intervals")
    start = F.col("day").cast("timestamp")
    counts = days.select("day", F.inline("readings")).withColumns({
        "bucket": time_bucket(start, interval), "year": F.year("day"), "season": season(start), "temp_bin": temp_bin(F.col("temperature_c"), 1)})
    middle = lambda c: F.percentile(c, F.lit(0.5), F.col("n"))
    trend = counts.groupBy("day_night", "bucket").agg(middle("temperature_c").alias("median_temp"), middle("humidity_pct").alias("median_humidity"))
    seconds = days.select(F.inline("seconds")).groupBy("temp_bucket", "day_night").agg(F.sum("n_timestamps").alias("n_timestamps"))
    grid = days.select(F.inline("grid")).groupBy("temp_bucket", "humidity_bucket").agg(F.sum("n_timestamps").alias("n_timestamps"))
    seasons = counts.groupBy(F.col("temp_bin").alias("temp_bucket"), "season").agg(F.sum("n").alias("n"))
    seasons = top_terms_other(seasons, ["temp_bucket"], "season", "n", 3)
    yearly = lambda metric, name: counts.groupBy("year", "season").agg(metric.alias(name))
    return {
        "climate_trend": fill_linear(trend, ["day_night"], "bucket", ["median_temp", "median_humidity"], interval_literal(interval)),
        "current_conditions": current_conditions_of(days.select("latest.*")),
        "day_night_temperature": counts.groupBy("bucket", "day_night").agg(middle("temp_bin").alias("median_temp_bin")),
        "temperature_day_night_share": seconds.withColumn("pct", share("n_timestamps", ())),
        "temperature_humidity_grid": grid,
        "season_distribution": seasons,
        "season_distribution_pct": seasons.withColumn("pct", share("n", ["temp_bucket"])),
        "yearly_season_max": yearly(F.max("temp_bin"), "max_temp_bin"),
        "yearly_season_median": yearly(middle("temp_bin"), "median_temp_bin"),
        "yearly_season_min": yearly(F.min("temp_bin"), "min_temp_bin"),
    }


def refresh_panels(spark: SparkSession, sink: EnrichmentSink, panels_path: str, batch_id: int, interval: str = "month") -> None:
    """Summarise the days that a written batch touched anew, then write all panels."""
    days_path = f"{panels_path}/days"
    written = spark.read.schema("ts TIMESTAMP").parquet(batch_folder(sink.readings, batch_id)).filter(F.col("ts").isNotNull())
    touched = written.select(F.to_date("ts").alias("day")).distinct().persist()
    try:
        first, last = touched.agg(F.min("day"), F.date_add(F.max("day"), 1)).first()
        readings = read_message_readings(spark, sink)
        readings = between(readings, str(first), str(last), partitioned=True) if first else readings.limit(0)
        whole_days = readings.select(*MEASURES).join(F.broadcast(touched), F.to_date("ts") == F.col("day"), "left_semi")  # at most a row per day
        day_summaries(whole_days).write.mode("overwrite").parquet(batch_folder(days_path, batch_id))
    finally:
        touched.unpersist()
    if (batch_id + 1) % sink.merge_every == 0:
        merge_batches(spark, days_path, DAY_SCHEMA, newest_of=["day"])
    days = latest_per_key(spark, days_path, DAY_SCHEMA, ["day"]).persist()
    try:
        for name, panel in panels_of_days(days, interval).items():
            panel.write.mode("overwrite").parquet(batch_folder(f"{panels_path}/{name}", batch_id))
    finally:
        days.unpersist()


def start_dashboard_refresh(
    messages: DataFrame,
    sink: EnrichmentSink,
    panels_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    interval: str = "month",
) -> StreamingQuery:
    """Enrich the topic stream and refresh every panel after each written batch."""
    write = _batch_writer(
        sink, decoded_batch, ["msg_id"], ["msg_id", "partition", "offset", "broker_ts", "key", "value_text"]
    )

    def write_and_refresh(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        refresh_panels(batch.sparkSession, sink, panels_path, batch_id, interval)

    return _start(messages, write_and_refresh, checkpoint, trigger, None)


def latest_panel(spark: SparkSession, panels_path: str, name: str) -> DataFrame:
    """The panel ``name`` as of the latest refresh."""
    return read_last_batch(spark, f"{panels_path}/{name}")
