"""Indoor readings beside the outdoor conditions of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.operators.asof import join_as_of
from meteoflux.operators.dimensions import attach_devices
from meteoflux.plans.insulation import OUTDOOR_MODEL, nearest_outdoor
from meteoflux.session import materialize
from meteoflux.sources.tables import read_archive, read_devices


def pair_with_outdoor(readings: DataFrame, devices: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Indoor ``readings`` with ``outdoor_ts``, ``outdoor_temperature_c``, ``outdoor_humidity_pct`` and ``outdoor_age_s``.

    Outdoor values are the latest ones, however old, of the nearest outdoor
    sensor within ``radius_km``; ``outdoor_age_s`` is how many seconds earlier
    they were taken.  All four are null where there is no such sensor or value.
    """
    indoor = devices.filter(F.coalesce("model", F.lit("")) != OUTDOOR_MODEL)
    sensors = materialize(devices.sparkSession, indoor.select("device_id").join(nearest_outdoor(devices, radius_km), "device_id", "left"), "outdoor_sensors")
    inside = attach_devices(readings, sensors, ["outdoor_id"], how="inner")
    used = sensors.filter("outdoor_id is not null").select(F.col("outdoor_id").alias("device_id")).distinct()
    outside = attach_devices(readings, used, [], how="inner").withColumnRenamed("device_id", "outdoor_id")
    paired = join_as_of(inside, outside, "outdoor_id", "ts", ["temperature_c", "humidity_pct"], "_outdoor")
    age = (F.unix_micros("ts") - F.unix_micros("_outdoor.ts")) / 1e6
    return paired.select(
        *readings.columns, F.col("_outdoor.ts").alias("outdoor_ts"), F.col("_outdoor.temperature_c").alias("outdoor_temperature_c"),
        F.col("_outdoor.humidity_pct").alias("outdoor_humidity_pct"), age.alias("outdoor_age_s"))


def indoor_outdoor_readings(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Every stored reading of an indoor device beside what its nearest outdoor sensor last measured."""
    readings = read_archive(spark, tables_dir).select("reading_id", "device_id", "ts", "temperature_c", "humidity_pct")
    return pair_with_outdoor(readings, read_devices(spark, tables_dir), radius_km)
