"""The dashboard's ten panels, computed from the stored readings.

All devices are pooled as one series, rows without a time are left out (the
dashboard's time filter never matches them) and replayed rows count as often as
they occur, except where a panel counts distinct reading times.  Labels are
those of ``operators.enrich`` with bin size 1 at the dashboard's site.  Every
panel takes ``by`` keys (such as ``["device_id"]``) to compute one dashboard
per group instead of pooling the fleet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions.bands import gauge_band
from meteoflux.functions.timeparse import to_second
from meteoflux.operators.buckets import interval_literal, time_bucket
from meteoflux.operators.enrich import with_labels
from meteoflux.operators.fill import fill_linear
from meteoflux.operators.filters import between, where
from meteoflux.operators.histogram import histogram
from meteoflux.operators.latest import latest
from meteoflux.operators.shares import share
from meteoflux.operators.topk import top_terms_other
from meteoflux.plans.buckets import bucket_by_choice, step_of_choice, with_auto_interval
from meteoflux.sources.tables import read_archive

MEASURES = ("ts", "temperature_c", "humidity_pct")


def timed_readings(spark: SparkSession, tables_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Stored readings that have a time, reduced to the measures and the ``by`` keys."""
    return read_archive(spark, tables_dir).filter(F.col("ts").isNotNull()).select(*by, *MEASURES)


AUTO = "auto"


def _in_buckets(readings: DataFrame, interval: str, by: Sequence[str]) -> DataFrame:
    """Labelled readings with the start of their time ``bucket``, and the ``interval`` chosen for their group if it is ``auto``."""
    if interval == AUTO:
        labelled = with_labels(with_auto_interval(readings, by))
        return labelled.withColumn("bucket", bucket_by_choice(F.col("ts"), F.col("interval")))
    return with_labels(readings).withColumns({"bucket": time_bucket(F.col("ts"), interval), "interval": F.lit(interval)})


def climate_trend_series(readings: DataFrame, interval: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Median temperature and humidity per day/night series and time bucket, gaps bridged; ``interval`` may be ``auto``."""
    medians = _in_buckets(readings, interval, by).groupBy(*by, "day_night", "interval", "bucket").agg(
        F.median("temperature_c").alias("median_temp"),
        F.median("humidity_pct").alias("median_humidity"),
    )
    step = step_of_choice(F.col("interval")) if interval == AUTO else interval_literal(interval)
    filled = fill_linear(medians, [*by, "day_night", "interval"], "bucket", ["median_temp", "median_humidity"], step)
    return filled.select(*by, "day_night", "bucket", "median_temp", "median_humidity", "is_filled")


def climate_trend(spark: SparkSession, tables_dir: str, interval: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Median temperature and humidity over time as day and night series (line chart)."""
    return climate_trend_series(timed_readings(spark, tables_dir, by), interval, by)


#: Time ranges that users pick, in hours: 2 to 16 hours, and a week to three years.
TREND_HOURS = (2, 12, 16, 7 * 24, 30 * 24, 90 * 24, 365 * 24, 730 * 24, 1095 * 24)


def time_range_trends(spark: SparkSession, tables_dir: str, now: str | None = None, hours: Sequence[int] = TREND_HOURS) -> DataFrame:
    """The climate trend over each of the last ``hours`` before ``now`` (the latest reading), in automatic intervals."""
    readings = timed_readings(spark, tables_dir)
    end = F.lit(now).cast("timestamp") if now else F.lit(readings.agg(F.max("ts")).first()[0]).cast("timestamp")
    age = F.unix_micros(end) - F.unix_micros("ts")
    recent = readings.filter((F.col("ts") <= end) & (F.col("ts") > end - F.make_dt_interval(hours=F.lit(max(hours)))))
    held = F.filter(F.array(*[F.lit(h) for h in hours]), lambda h: age < h.cast("long") * 3_600_000_000)
    return climate_trend_series(recent.withColumn("range_hours", F.explode(held)), AUTO, ["range_hours"])


def current_conditions_of(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    latest_row = latest(readings, by=by)
    return latest_row.withColumns(
        {"temp_band": gauge_band(F.col("temperature_c")), "humidity_band": gauge_band(F.col("humidity_pct"))}
    )


def current_conditions(spark: SparkSession, tables_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """The latest reading with the gauge colour band of each measure (gauge)."""
    return current_conditions_of(timed_readings(spark, tables_dir, by), by)


def day_night_temperature_of(readings: DataFrame, interval: str = "month", by: Sequence[str] = ()) -> DataFrame:
    return _in_buckets(readings, interval, by).groupBy(*by, "bucket", "day_night").agg(
        F.median("temp_bin").alias("median_temp_bin")
    )


def day_night_temperature(spark: SparkSession, tables_dir: str, interval: str = "month", by: Sequence[str] = ()) -> DataFrame:
    """Median temperature bin per time bucket, split into day and night (bar chart)."""
    return day_night_temperature_of(timed_readings(spark, tables_dir, by), interval, by)


def temperature_day_night_share_of(readings: DataFrame, width: int = 1, by: Sequence[str] = ()) -> DataFrame:
    # whole seconds are counted, so each second must have one label
    labelled = with_labels(readings.drop("day_night").withColumn("ts", to_second(F.col("ts"))))
    bucket = (F.floor(F.col("temp_bin") / F.lit(width)) * F.lit(width)).cast("bigint")
    leaves = labelled.groupBy(*by, bucket.alias("temp_bucket"), "day_night").agg(
        F.count_distinct("ts").alias("n_timestamps")
    )
    # The leaves are few (temperature buckets times three labels), so the total
    # is taken over the aggregate in one window.
    return leaves.withColumn("pct", share("n_timestamps", by))


def temperature_day_night_share(spark: SparkSession, tables_dir: str, width: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Distinct seconds with readings per temperature bucket and day/night, as % of all leaves (treemap)."""
    return temperature_day_night_share_of(timed_readings(spark, tables_dir, by), width, by)


def temperature_humidity_grid_of(
    readings: DataFrame, temp_width: float = 1, humidity_width: float = 5, by: Sequence[str] = ()
) -> DataFrame:
    cells = histogram(
        readings, {"temperature_c": temp_width, "humidity_pct": humidity_width}, [F.count_distinct("ts").alias("n_timestamps")], by
    )
    return cells.select(
        *by,
        F.col("temperature_c_bucket").alias("temp_bucket"), F.col("humidity_pct_bucket").alias("humidity_bucket"), "n_timestamps"
    )


def temperature_humidity_grid(
    spark: SparkSession, tables_dir: str, temp_width: float = 1, humidity_width: float = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Histogram of raw temperature against humidity, distinct reading times per cell (heatmap)."""
    return temperature_humidity_grid_of(timed_readings(spark, tables_dir, by), temp_width, humidity_width, by)


def season_counts(readings: DataFrame, width: int = 1, top: int = 3, by: Sequence[str] = ()) -> DataFrame:
    labelled = with_labels(readings, day_night=False)
    bucket = (F.floor(F.col("temp_bin") / F.lit(width)) * F.lit(width)).cast("bigint")
    counts = labelled.groupBy(*by, bucket.alias("temp_bucket"), "season").agg(F.count("*").alias("n"))
    return top_terms_other(counts, [*by, "temp_bucket"], "season", "n", top)


def season_distribution(
    spark: SparkSession, tables_dir: str, width: int = 1, top: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """Readings per temperature bucket for its top seasons, the rest as Other (stacked bar)."""
    return season_counts(timed_readings(spark, tables_dir, by), width, top, by).select(*by, "temp_bucket", "season", "n")


def season_distribution_pct(
    spark: SparkSession, tables_dir: str, width: int = 1, top: int = 3, by: Sequence[str] = ()
) -> DataFrame:
    """As ``season_distribution`` with each count as a percentage of its bucket (100% bar)."""
    counts = season_counts(timed_readings(spark, tables_dir, by), width, top, by)
    return counts.withColumn("pct", share("n", [*by, "temp_bucket"])).select(
        *by, "temp_bucket", "season", "n", "pct"
    )


def yearly_season_of(readings: DataFrame, metric: str, by: Sequence[str] = ()) -> DataFrame:
    labelled = with_labels(readings, day_night=False)
    agg = {
        "max": F.max("temp_bin").alias("max_temp_bin"),
        "median": F.median("temp_bin").alias("median_temp_bin"),
        "min": F.min("temp_bin").alias("min_temp_bin"),
    }[metric]
    return labelled.groupBy(*by, "year", "season").agg(agg)


def yearly_season_max(spark: SparkSession, tables_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Highest temperature bin in each season of each calendar year."""
    return yearly_season_of(timed_readings(spark, tables_dir, by), "max", by)


def yearly_season_median(spark: SparkSession, tables_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Median temperature bin in each season of each calendar year."""
    return yearly_season_of(timed_readings(spark, tables_dir, by), "median", by)


def yearly_season_min(spark: SparkSession, tables_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Lowest temperature bin in each season of each calendar year."""
    return yearly_season_of(timed_readings(spark, tables_dir, by), "min", by)


# The ten panels of the dashboard, each a function of the timed readings.
PANELS = {
    "climate_trend": lambda r, interval: climate_trend_series(r, interval),
    "current_conditions": lambda r, interval: current_conditions_of(r),
    "day_night_temperature": lambda r, interval: day_night_temperature_of(r, interval),
    "temperature_day_night_share": lambda r, interval: temperature_day_night_share_of(r),
    "temperature_humidity_grid": lambda r, interval: temperature_humidity_grid_of(r),
    "season_distribution": lambda r, interval: season_counts(r).select("temp_bucket", "season", "n"),
    "season_distribution_pct": lambda r, interval: season_counts(r).withColumn("pct", share("n", ["temp_bucket"])),
    "yearly_season_max": lambda r, interval: yearly_season_of(r, "max"),
    "yearly_season_median": lambda r, interval: yearly_season_of(r, "median"),
    "yearly_season_min": lambda r, interval: yearly_season_of(r, "min"),
}


def dashboard_snapshot(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    end: str | None = None,
    seasons=None,
    years=None,
    day_night=None,
    interval: str = "month",
    output_path: str | None = None,
) -> DataFrame:
    """Refresh all ten panels under one time range and filter, writing each panel's result.

    The filtered readings are written once, with their labels, to
    ``<output>/readings`` and every panel reads that copy, so the archive is
    scanned and labelled once however many panels there are.  Each panel is written to ``<output>/<panel>``.  Returns one row
    per panel with the number of rows written and the folder.
    """
    from meteoflux.session import new_output_path

    out = output_path or new_output_path(spark, "dashboard_snapshot")
    readings = where(between(timed_readings(spark, tables_dir), start, end), seasons, years, day_night)
    readings.write.mode("overwrite").parquet(f"{out}/readings")
    shared = spark.read.parquet(f"{out}/readings")
    summaries = []
    for name, panel in PANELS.items():
        path = f"{out}/{name}"
        panel(shared, interval).write.mode("overwrite").parquet(path)
        summaries.append(
            spark.read.parquet(path).agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("panel"), "n_rows", F.lit(path).alias("path")
            )
        )
    result = summaries[0]
    for summary in summaries[1:]:
        result = result.unionByName(summary)
    return result


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the panels above return.  Times are taken in UTC explicitly.
_SEASON_SQL = (
    "CASE WHEN month(u)*100 + day(u) BETWEEN 321 AND 620 THEN 'Primavera' "
    "WHEN month(u)*100 + day(u) BETWEEN 621 AND 920 THEN 'Estate' "
    "WHEN month(u)*100 + day(u) BETWEEN 921 AND 1220 THEN 'Autunno' ELSE 'Inverno' END"
)
_TIMED_SQL = (
    "SELECT *, timezone('UTC', ts) AS u, CAST(floor(temperature_c) AS BIGINT) AS temp_bin "
    "FROM readings_archive WHERE ts IS NOT NULL"
)


def _band_sql(col: str) -> str:
    return (
        f"CASE WHEN {col} >= 0 AND {col} < 10 THEN '0-10' WHEN {col} >= 10 AND {col} < 20 THEN '10-20' "
        f"WHEN {col} >= 20 AND {col} < 30 THEN '20-30' WHEN {col} >= 30 AND {col} < 35 THEN '30-35' "
        f"WHEN {col} >= 40 AND {col} < 100 THEN '40-100' END"
    )


def _yearly_season_sql(agg: str, alias: str) -> str:
    return (
        f"SELECT CAST(year(u) AS INT) AS year, {_SEASON_SQL} AS season, {agg}(temp_bin) AS {alias} "
        f"FROM ({_TIMED_SQL}) GROUP BY 1, 2"
    )


YEARLY_SEASON_MAX_SQL = _yearly_season_sql("max", "max_temp_bin")
YEARLY_SEASON_MIN_SQL = _yearly_season_sql("min", "min_temp_bin")
YEARLY_SEASON_MEDIAN_SQL = _yearly_season_sql("median", "median_temp_bin")

CURRENT_CONDITIONS_SQL = (
    f"SELECT timezone('UTC', ts) AS ts, temperature_c, humidity_pct, {_band_sql('temperature_c')} AS temp_band, "
    f"{_band_sql('humidity_pct')} AS humidity_band FROM readings_archive WHERE ts IS NOT NULL "
    "ORDER BY ts DESC, temperature_c DESC, humidity_pct DESC LIMIT 1"
)

SEASON_DISTRIBUTION_SQL = f"""
WITH counts AS (
  SELECT temp_bin AS temp_bucket, {_SEASON_SQL} AS season, count(*) AS n FROM ({_TIMED_SQL}) GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY temp_bucket ORDER BY n DESC, season ASC) AS rk FROM counts
)
SELECT temp_bucket, CASE WHEN rk <= 3 THEN season ELSE 'Other' END AS season, sum(n)::BIGINT AS n
FROM ranked GROUP BY 1, 2
"""

TEMPERATURE_HUMIDITY_GRID_SQL = f"""
SELECT floor(round(temperature_c * 1e6) / 1e6) AS temp_bucket,
       floor(round(humidity_pct * 1e6) / 5e6) * 5 AS humidity_bucket,
       count(DISTINCT ts) AS n_timestamps
FROM ({_TIMED_SQL}) GROUP BY 1, 2
"""
