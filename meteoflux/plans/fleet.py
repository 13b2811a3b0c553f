"""Jobs that use each device's own site from the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions.bands import gauge_band
from meteoflux.functions.solar import DAY, NIGHT, add_day_night, add_sun_events
from meteoflux.functions.measures import strip_space
from meteoflux.functions.timeparse import HISTORY_ZONE
from meteoflux.operators.dimensions import attach_devices
from meteoflux.operators.fill import fill_linear
from meteoflux.operators.latest import latest
from meteoflux.sources.tables import read_archive, read_devices


def site_day_night(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Label each reading day or night at its own device's coordinates.

    ``unknown`` for a missing time, an unregistered device, missing
    coordinates, or a date without sunrise or sunset (polar day or night).
    """
    located = attach_devices(readings, devices, ["lat", "lon"])
    return add_day_night(located, "ts", F.col("lat"), F.col("lon")).drop("lat", "lon")


def site_day_night_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day/night label of every stored reading at its device's site."""
    readings = read_archive(spark, tables_dir).select("reading_id", "device_id", "ts")
    return site_day_night(readings, read_devices(spark, tables_dir)).select(
        "reading_id", "device_id", "ts", "day_night"
    )


def day_night_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and month: median day temperature minus median night temperature."""
    readings = (
        read_archive(spark, tables_dir)
        .filter(F.col("ts").isNotNull())
        .select("device_id", "ts", "temperature_c")
    )
    labelled = site_day_night(readings, read_devices(spark, tables_dir))
    label = F.col("day_night")
    monthly = labelled.groupBy("device_id", F.date_trunc("month", "ts").alias("month")).agg(
        F.median(F.when(label == DAY, F.col("temperature_c"))).alias("median_day"),
        F.median(F.when(label == NIGHT, F.col("temperature_c"))).alias("median_night"),
    )
    return monthly.filter(F.col("median_day").isNotNull() & F.col("median_night").isNotNull()).withColumn(
        "spread", F.col("median_day") - F.col("median_night")
    )


def fleet_current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest reading of every device with its site name and gauge bands."""
    readings = read_archive(spark, tables_dir).filter(F.col("ts").isNotNull())
    newest = latest(readings.select("device_id", "ts", "temperature_c", "humidity_pct"), by=["device_id"])
    sites = read_devices(spark, tables_dir).select("device_id", strip_space(F.col("site_name")).alias("site_name"))
    return attach_devices(newest, sites, ["site_name"]).select(
        "device_id",
        "site_name",
        "ts",
        "temperature_c",
        "humidity_pct",
        gauge_band(F.col("temperature_c")).alias("temp_band"),
        gauge_band(F.col("humidity_pct")).alias("humidity_band"),
    )


def sun_calendar(devices: DataFrame, start: str, end: str, partitions: int | None = None) -> DataFrame:
    """Sunrise and sunset of every located device for each solar date in [start, end]."""
    located = devices.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("device_id", "lat", "lon")
    if partitions:
        # Spread devices before generating dates, so the expansion runs in parallel.
        located = located.repartition(partitions, "device_id")
    dates = located.withColumn(
        "solar_date", F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    ).withColumn("__n", F.unix_date("solar_date"))
    events = add_sun_events(dates, "__n", F.col("lat"), F.col("lon"))
    return events.select("device_id", "solar_date", "sunrise", "sunset")


def sun_times(spark: SparkSession, tables_dir: str, start: str = "2021-01-01", end: str = "2024-12-31") -> DataFrame:
    """Sunrise and sunset table for every device site and date in a range."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sun_calendar(read_devices(spark, tables_dir), start, end, partitions)


# Reference SQL (DuckDB, tables registered as views under their names).
FLEET_CURRENT_CONDITIONS_SQL = """
WITH newest AS (
  SELECT DISTINCT ON (device_id) device_id, ts, temperature_c, humidity_pct
  FROM readings_archive WHERE ts IS NOT NULL
  ORDER BY device_id, ts DESC, temperature_c DESC, humidity_pct DESC
)
SELECT n.device_id, trim(d.site_name) AS site_name, timezone('UTC', n.ts) AS ts, n.temperature_c, n.humidity_pct,
       CASE WHEN temperature_c >= 0 AND temperature_c < 10 THEN '0-10' WHEN temperature_c >= 10 AND temperature_c < 20 THEN '10-20'
            WHEN temperature_c >= 20 AND temperature_c < 30 THEN '20-30' WHEN temperature_c >= 30 AND temperature_c < 35 THEN '30-35'
            WHEN temperature_c >= 40 AND temperature_c < 100 THEN '40-100' END AS temp_band,
       CASE WHEN humidity_pct >= 0 AND humidity_pct < 10 THEN '0-10' WHEN humidity_pct >= 10 AND humidity_pct < 20 THEN '10-20'
            WHEN humidity_pct >= 20 AND humidity_pct < 30 THEN '20-30' WHEN humidity_pct >= 30 AND humidity_pct < 35 THEN '30-35'
            WHEN humidity_pct >= 40 AND humidity_pct < 100 THEN '40-100' END AS humidity_band
FROM newest n LEFT JOIN devices d ON d.device_id = n.device_id
"""


def local_zones(devices: DataFrame, default: str = HISTORY_ZONE) -> DataFrame:
    """``device_id`` and ``zone``: the device's time zone, or ``default`` where it is missing or unknown."""
    known = list(devices.sparkSession._jvm.java.time.ZoneId.getAvailableZoneIds())
    return devices.select("device_id", F.when(F.col("tz").isin(known), F.col("tz")).otherwise(F.lit(default)).alias("zone"))


def local_day_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medians per device and local day of its site, from its first day to its last; empty days are bridged.

    ``day_start`` is the instant at which the day begins there and ``day_hours``
    its length, 23 or 25 when the clocks change.  Devices without a known zone
    are taken to be in that of the export app.
    """
    timed = read_archive(spark, tables_dir).filter(F.col("ts").isNotNull())
    placed = attach_devices(timed, local_zones(read_devices(spark, tables_dir)), ["zone"])
    placed = placed.withColumn("zone", F.coalesce("zone", F.lit(HISTORY_ZONE)))
    days = placed.groupBy("device_id", "zone", F.date_trunc("day", F.from_utc_timestamp("ts", F.col("zone"))).alias("midnight")).agg(
        F.count("*").alias("n"), F.median("temperature_c").alias("median_temp"), F.median("humidity_pct").alias("median_humidity"))
    begins = lambda midnight: F.to_utc_timestamp(midnight, F.col("zone"))
    filled = fill_linear(days, ["device_id", "zone"], "midnight", ["n", "median_temp", "median_humidity"], "1 day", lambda m: F.unix_micros(begins(m)))
    start, after = begins(F.col("midnight")), begins(F.col("midnight") + F.expr("interval 1 day"))
    return filled.select(
        "device_id", F.to_date("midnight").alias("day"), start.alias("day_start"), ((F.unix_micros(after) - F.unix_micros(start)) / 3.6e9).alias("day_hours"),
        F.when(F.col("is_filled"), F.lit(0)).otherwise(F.col("n")).cast("bigint").alias("n"), "median_temp", "median_humidity", "is_filled")
