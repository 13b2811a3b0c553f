"""Analytics over the stored readings (``readings_archive``).

Conventions shared by these jobs: calendar parts are UTC; repeated (replayed)
rows count as often as they occur unless a job says otherwise; medians and
percentiles are exact unless the job is named approximate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.functions.bands import gauge_band
from meteoflux.functions.calendar import season
from meteoflux.operators.enrich import enrich, with_labels
from meteoflux.operators.filters import between, last, where
from meteoflux.operators.topk import top_terms_and_rest
from meteoflux.operators.stats import ols, pearson
from meteoflux.session import new_output_path
from meteoflux.sources.sinks import read_back
from meteoflux.sources.tables import read_archive

ARCHIVE_COLUMNS = ("reading_id", "device_id", "ts", "temperature_c", "humidity_pct", "source", "ingested_at")
ARCHIVE_SCHEMA = (
    "reading_id BIGINT, device_id STRING, ts TIMESTAMP, temperature_c DOUBLE, "
    "humidity_pct DOUBLE, source STRING, ingested_at TIMESTAMP"
)
ENRICHED_ORDER = (
    "reading_id", "device_id", "ts", "temperature_c", "humidity_pct",
    "temp_bin", "month", "day", "year", "season", "day_night",
)
# Percent ranks reported by the percentile jobs.
PERCENTS = (5, 25, 50, 75, 95)
# percentile_approx accuracy: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, tables_dir).filter(F.col("ts").isNotNull())


def archive_enrich(spark: SparkSession, tables_dir: str, bin_size: int = 1) -> DataFrame:
    """Every stored reading with temperature bin, calendar parts, season and day/night.

    Replays and glitch values stay.  ``ts`` is truncated to the second.
    """
    readings = read_archive(spark, tables_dir).select(*ARCHIVE_COLUMNS[:5])
    return enrich(readings, bin_size=bin_size).select(*ENRICHED_ORDER)


def diurnal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical day per season: median temperature and humidity for each UTC hour."""
    readings = _timed(spark, tables_dir).select("ts", "temperature_c", "humidity_pct")
    return readings.groupBy(season(F.col("ts")).alias("season"), F.hour("ts").alias("hour_of_day")).agg(
        F.count("*").alias("n"),
        F.median("temperature_c").alias("median_temp"),
        F.median("humidity_pct").alias("median_humidity"),
    )


def monthly_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median temperature per calendar month of each year and its change from a year before."""
    readings = _timed(spark, tables_dir).select("ts", "temperature_c")
    monthly = readings.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.median("temperature_c").alias("median_temp")
    )
    # The monthly aggregate is small (months x years); compare each year with the
    # previous one through a range frame of exactly one year back.
    prior = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    return monthly.withColumn(
        "delta_vs_prior_year", F.col("median_temp") - F.first("median_temp").over(prior)
    )


def site_season_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, median and maximum temperature bin per device, year and season."""
    labelled = with_labels(_timed(spark, tables_dir).select("device_id", "ts", "temperature_c"), day_night=False)
    return labelled.groupBy("device_id", "year", "season").agg(
        F.min("temp_bin").alias("min_temp_bin"),
        F.median("temp_bin").alias("median_temp_bin"),
        F.max("temp_bin").alias("max_temp_bin"),
    )


def _percentile_columns(values, prefix: str = "p") -> list:
    return [F.col("__p")[i].alias(f"{prefix}{p:02d}") for i, p in enumerate(values)]


def monthly_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact temperature percentiles per UTC month, interpolated between closest ranks."""
    readings = _timed(spark, tables_dir).select("ts", "temperature_c")
    fractions = [p / 100.0 for p in PERCENTS]
    agg = readings.groupBy(F.date_trunc("month", "ts").alias("month")).agg(
        F.count("*").alias("n"), F.percentile("temperature_c", F.array(*[F.lit(f) for f in fractions])).alias("__p")
    )
    return agg.select("month", "n", *_percentile_columns(PERCENTS))


def approx_monthly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate temperature percentiles per device and month (rank error under 1%)."""
    readings = _timed(spark, tables_dir).select("device_id", "ts", "temperature_c")
    fractions = F.array(*[F.lit(p / 100.0) for p in PERCENTS])
    agg = readings.groupBy("device_id", F.date_trunc("month", "ts").alias("month")).agg(
        F.count("*").alias("n"), F.percentile_approx("temperature_c", fractions, APPROX_ACCURACY).alias("__p")
    )
    return agg.select("device_id", "month", "n", *_percentile_columns(PERCENTS))


def approx_monthly_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median temperature and humidity per device and month (rank error under 1%)."""
    readings = _timed(spark, tables_dir).select("device_id", "ts", "temperature_c", "humidity_pct")
    return readings.groupBy("device_id", F.date_trunc("month", "ts").alias("month")).agg(
        F.count("*").alias("n"),
        F.percentile_approx("temperature_c", 0.5, APPROX_ACCURACY).alias("median_temp"),
        F.percentile_approx("humidity_pct", 0.5, APPROX_ACCURACY).alias("median_humidity"),
    )


def approx_distinct_timestamps(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct reading times per temperature bin and season, with relative error ``rsd``.

    Each group keeps one sketch that starts small and grows with the distinct
    times it sees, up to the size that ``rsd`` needs.
    """
    labelled = with_labels(_timed(spark, tables_dir).select("ts", "temperature_c"), day_night=False)
    registers_log2 = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg(F.unix_micros("ts"), registers_log2)
    return labelled.groupBy("temp_bin", "season").agg(F.hll_sketch_estimate(sketch).alias("n_timestamps_approx"))


def device_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: rows, distinct times, min/median/max of both measures.

    Distinct times are counted apart: next to a distinct count, Spark would keep
    and shuffle the medians' buffers for every single time.
    """
    readings = _timed(spark, tables_dir).select("device_id", "ts", "temperature_c", "humidity_pct")
    times = readings.select("device_id", "ts").distinct().groupBy(
        F.col("device_id").alias("__device"), F.to_date("ts").alias("__day")
    ).agg(F.count("*").alias("n_timestamps"))
    measures = readings.groupBy("device_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"),
        F.min("temperature_c").alias("min_temp"),
        F.median("temperature_c").alias("median_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.min("humidity_pct").alias("min_humidity"),
        F.median("humidity_pct").alias("median_humidity"),
        F.max("humidity_pct").alias("max_humidity"),
    )
    same = F.col("device_id").eqNullSafe(F.col("__device")) & (F.col("day") == F.col("__day"))
    columns = measures.columns
    return measures.join(times, same).select(*columns[:3], "n_timestamps", *columns[3:])


IDENTITY = ("device_id", "ts", "temperature_c", "humidity_pct", "source")


def first_copies(readings: DataFrame) -> DataFrame:
    """One row per reading identity: the copy stored first (ties: smallest id).

    Grouping treats NULL times as equal.  The minimum of a struct is an ordinary
    aggregate, so each task keeps one candidate per identity before the shuffle.
    """
    best = F.min(F.struct("ingested_at", "reading_id")).alias("__first")
    return readings.groupBy(*IDENTITY).agg(best).select(
        F.col("__first.reading_id").alias("reading_id"),
        *IDENTITY,
        F.col("__first.ingested_at").alias("ingested_at"),
    )


def distinct_readings(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Remove replayed copies, keep the first stored one, and write the table.

    The table is written to ``output_path`` (a fresh folder under the session's
    checkpoint folder by default) and read back.
    """
    path = output_path or new_output_path(spark, "distinct_readings")
    first_copies(read_archive(spark, tables_dir)).select(*ARCHIVE_COLUMNS).write.mode("overwrite").parquet(path)
    return read_back(spark, path, ARCHIVE_SCHEMA)


def replay_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: rows, distinct readings, replays, and times carrying conflicting measures."""
    readings = read_archive(spark, tables_dir).select(*IDENTITY)
    identities = readings.groupBy(*IDENTITY).agg(F.count("*").alias("copies"))
    per_ts = identities.groupBy("device_id", "ts").agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("identities"),
        F.count_distinct("temperature_c", "humidity_pct").alias("pairs"),
    )
    return per_ts.groupBy("device_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("identities").alias("n_distinct"),
        (F.sum("rows") - F.sum("identities")).alias("n_replays"),
        F.count_if(F.col("ts").isNotNull() & (F.col("pairs") >= 2)).alias("n_conflicting_ts"),
    )


def late_readings(spark: SparkSession, tables_dir: str, late_after_hours: float = 1.0) -> DataFrame:
    """Backfill volume and delay per device and source: rows stored long after their time."""
    readings = _timed(spark, tables_dir).select("device_id", "source", "ts", "ingested_at")
    delay_h = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(3_600_000_000.0)
    late = delay_h > F.lit(float(late_after_hours))
    return readings.groupBy("device_id", "source").agg(
        F.count("*").alias("n"),
        F.count_if(late).alias("n_late"),
        F.max(delay_h).alias("max_delay_h"),
        F.min(F.when(late, F.col("ts"))).alias("first_late_ts"),
    )


# Range of ``readings_between`` when it is called without any: the live-feed period of the archive.
DEFAULT_START = "2024-09-10 00:00:00"
DEFAULT_END = "2025-01-01 00:00:00"


def readings_between(
    spark: SparkSession,
    tables_dir: str,
    start: str | None = None,
    end: str | None = None,
    duration: str | None = None,
    now: str | None = None,
) -> DataFrame:
    """Readings with ``start <= ts < end``, or the ``duration`` before an explicit ``now``.

    Times are UTC texts such as ``'2024-10-01 00:00:00'``; ``duration`` is an
    interval such as ``'7 days'``.  With only one bound the other side is open;
    without any, the live-feed period is taken.  The filter reaches the parquet scan.
    """
    readings = read_archive(spark, tables_dir)
    if duration is not None:
        if now is None:
            raise ValueError("a duration needs an explicit now")
        return last(readings, duration, now).select(*ARCHIVE_COLUMNS)
    if start is None and end is None:
        start, end = DEFAULT_START, DEFAULT_END
    return between(readings, start, end).select(*ARCHIVE_COLUMNS)


def season_year_filter(
    spark: SparkSession,
    tables_dir: str,
    seasons: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    day_night: Iterable[str] | None = None,
) -> DataFrame:
    """Readings restricted to the chosen seasons, years and day/night classes.

    An empty or omitted set does not filter.  A year set becomes a ``ts`` range
    as well, so the time bounds reach the parquet scan.
    """
    readings = read_archive(spark, tables_dir).select(*ARCHIVE_COLUMNS[:5])
    labelled = where(readings, seasons, years, day_night)
    return labelled.select(*ARCHIVE_COLUMNS[:5], "season", "year", "day_night")


def comfort_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per (temperature band, humidity band) of the gauge, all rows included."""
    readings = read_archive(spark, tables_dir).select("temperature_c", "humidity_pct")
    return readings.groupBy(
        gauge_band(F.col("temperature_c")).alias("temp_band"),
        gauge_band(F.col("humidity_pct")).alias("humidity_band"),
    ).agg(F.count("*").alias("n"))


def humidity_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of temperature and humidity within each season."""
    readings = _timed(spark, tables_dir).select("ts", "temperature_c", "humidity_pct")
    return readings.groupBy(season(F.col("ts")).alias("season")).agg(
        F.count("*").alias("n"), pearson(F.col("temperature_c"), F.col("humidity_pct")).alias("correlation")
    )


def season_humidity_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of humidity on temperature per device and season."""
    readings = _timed(spark, tables_dir).select("device_id", "ts", "temperature_c", "humidity_pct")
    fit = ols(F.col("temperature_c"), F.col("humidity_pct"))
    return readings.groupBy("device_id", season(F.col("ts")).alias("season")).agg(
        F.count("*").alias("n"),
        fit["slope"].alias("slope"),
        fit["intercept"].alias("intercept"),
        fit["r2"].alias("r2"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return.  Times are taken in UTC explicitly.
_SEASON_SQL = (
    "CASE WHEN month(u)*100 + day(u) BETWEEN 321 AND 620 THEN 'Primavera' "
    "WHEN month(u)*100 + day(u) BETWEEN 621 AND 920 THEN 'Estate' "
    "WHEN month(u)*100 + day(u) BETWEEN 921 AND 1220 THEN 'Autunno' ELSE 'Inverno' END"
)
_TIMED_SQL = (
    "SELECT *, timezone('UTC', ts) AS u, CAST(floor(temperature_c) AS BIGINT) AS temp_bin "
    "FROM readings_archive WHERE ts IS NOT NULL"
)

DIURNAL_PROFILE_SQL = f"""
SELECT {_SEASON_SQL} AS season, CAST(hour(u) AS INT) AS hour_of_day, count(*) AS n,
       median(temperature_c) AS median_temp, median(humidity_pct) AS median_humidity
FROM ({_TIMED_SQL}) GROUP BY 1, 2
"""

MONTHLY_YEAR_OVER_YEAR_SQL = f"""
WITH m AS (
  SELECT CAST(year(u) AS INT) AS year, CAST(month(u) AS INT) AS month, median(temperature_c) AS median_temp
  FROM ({_TIMED_SQL}) GROUP BY 1, 2
)
SELECT a.year, a.month, a.median_temp, a.median_temp - b.median_temp AS delta_vs_prior_year
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

SITE_SEASON_EXTREMES_SQL = f"""
SELECT device_id, CAST(year(u) AS INT) AS year, {_SEASON_SQL} AS season, min(temp_bin) AS min_temp_bin,
       median(temp_bin) AS median_temp_bin, max(temp_bin) AS max_temp_bin
FROM ({_TIMED_SQL}) GROUP BY 1, 2, 3
"""

MONTHLY_TEMPERATURE_PERCENTILES_SQL = f"""
SELECT date_trunc('month', u) AS month, count(*) AS n,
       quantile_cont(temperature_c, 0.05) AS p05, quantile_cont(temperature_c, 0.25) AS p25,
       quantile_cont(temperature_c, 0.5) AS p50, quantile_cont(temperature_c, 0.75) AS p75,
       quantile_cont(temperature_c, 0.95) AS p95
FROM ({_TIMED_SQL}) GROUP BY 1
"""

DEVICE_DAILY_SUMMARY_SQL = f"""
SELECT device_id, CAST(u AS DATE) AS day, count(*) AS n, count(DISTINCT ts) AS n_timestamps,
       min(temperature_c) AS min_temp, median(temperature_c) AS median_temp, max(temperature_c) AS max_temp,
       min(humidity_pct) AS min_humidity, median(humidity_pct) AS median_humidity, max(humidity_pct) AS max_humidity
FROM ({_TIMED_SQL}) GROUP BY 1, 2
"""

REPLAY_DUPLICATE_REPORT_SQL = """
WITH per_ts AS (
  SELECT device_id, ts, count(*) AS rows_,
         count(DISTINCT (temperature_c, humidity_pct, source)) AS ids,
         count(DISTINCT (temperature_c, humidity_pct)) AS pairs
  FROM readings_archive GROUP BY 1, 2
)
SELECT device_id, sum(rows_)::BIGINT AS n_rows, sum(ids)::BIGINT AS n_distinct,
       (sum(rows_) - sum(ids))::BIGINT AS n_replays,
       count(*) FILTER (WHERE ts IS NOT NULL AND pairs >= 2) AS n_conflicting_ts
FROM per_ts GROUP BY 1
"""

LATE_READINGS_SQL = """
SELECT device_id, source, count(*) AS n,
       count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(ts)) / 3600e6 > 1) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(ts)) / 3600e6) AS max_delay_h,
       timezone('UTC', min(ts) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(ts)) / 3600e6 > 1)) AS first_late_ts
FROM readings_archive WHERE ts IS NOT NULL GROUP BY 1, 2
"""

COMFORT_BAND_COUNTS_SQL = """
SELECT CASE WHEN temperature_c >= 0 AND temperature_c < 10 THEN '0-10' WHEN temperature_c >= 10 AND temperature_c < 20 THEN '10-20'
            WHEN temperature_c >= 20 AND temperature_c < 30 THEN '20-30' WHEN temperature_c >= 30 AND temperature_c < 35 THEN '30-35'
            WHEN temperature_c >= 40 AND temperature_c < 100 THEN '40-100' END AS temp_band,
       CASE WHEN humidity_pct >= 0 AND humidity_pct < 10 THEN '0-10' WHEN humidity_pct >= 10 AND humidity_pct < 20 THEN '10-20'
            WHEN humidity_pct >= 20 AND humidity_pct < 30 THEN '20-30' WHEN humidity_pct >= 30 AND humidity_pct < 35 THEN '30-35'
            WHEN humidity_pct >= 40 AND humidity_pct < 100 THEN '40-100' END AS humidity_band,
       count(*) AS n
FROM readings_archive GROUP BY 1, 2
"""

READINGS_BETWEEN_SQL = """
SELECT reading_id, device_id, timezone('UTC', ts) AS ts, temperature_c, humidity_pct, source,
       timezone('UTC', ingested_at) AS ingested_at
FROM readings_archive
WHERE timezone('UTC', ts) >= TIMESTAMP '2024-09-10 00:00:00' AND timezone('UTC', ts) < TIMESTAMP '2025-01-01 00:00:00'
"""

HUMIDITY_CORRELATION_SQL = f"""
SELECT {_SEASON_SQL} AS season, count(*) AS n,
       CASE WHEN stddev_samp(temperature_c) = 0 OR stddev_samp(humidity_pct) = 0 THEN NULL
            ELSE covar_samp(temperature_c, humidity_pct) / (stddev_samp(temperature_c) * stddev_samp(humidity_pct)) END AS correlation
FROM ({_TIMED_SQL}) GROUP BY 1
"""

SEASON_HUMIDITY_REGRESSION_SQL = f"""
WITH g AS (
  SELECT device_id, {_SEASON_SQL} AS season, count(*) AS n,
         CASE WHEN var_samp(temperature_c) = 0 THEN NULL
              ELSE covar_samp(temperature_c, humidity_pct) / var_samp(temperature_c) END AS slope,
         avg(temperature_c) AS mt, avg(humidity_pct) AS mh,
         CASE WHEN stddev_samp(temperature_c) = 0 OR stddev_samp(humidity_pct) = 0 THEN NULL
              ELSE covar_samp(temperature_c, humidity_pct) / (stddev_samp(temperature_c) * stddev_samp(humidity_pct)) END AS r
  FROM ({_TIMED_SQL}) GROUP BY 1, 2
)
SELECT device_id, season, n, slope, mh - slope * mt AS intercept, r * r AS r2 FROM g
"""


def most_humid_devices(spark: SparkSession, tables_dir: str, top: int = 4) -> DataFrame:
    """Each month's ``top`` devices by median humidity, then all other devices' readings together (null device)."""
    timed = read_archive(spark, tables_dir).filter(F.col("ts").isNotNull()).withColumn("month", F.date_trunc("month", "ts"))
    metrics = {"n": F.count("*"), "median_humidity": F.median("humidity_pct"), "median_temp": F.median("temperature_c")}
    ranked = top_terms_and_rest(timed, ["month"], "device_id", F.median("humidity_pct"), metrics, top, {"n_timestamps": "ts"})
    return ranked.select("month", "rank", "device_id", "n", "n_timestamps", "median_humidity", "median_temp")
