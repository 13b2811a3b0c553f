"""How well indoor sites are shielded from the swing of outdoor temperature.

Each indoor sensor is paired with the nearest outdoor sensor (model
``TH-Outdoor``) within ``radius_km``.  Candidate pairs come from an equi-join
on grid cells (one degree of latitude; enough longitude cells to cover the
radius at that latitude), never from pairing every device with every other.
For every UTC month both sensors report in, the spread (sample standard
deviation) of indoor temperature is divided by the outdoor spread; the
damping is the median of those ratios and the score is ``1 - damping``,
clipped to [0, 1]: 1 means the indoor temperature does not follow the outdoor
swing at all, 0 that it swings as much or more.  A device that cannot be scored
is listed with the reason.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoflux.sources.tables import read_archive, read_devices

OUTDOOR_MODEL = "TH-Outdoor"
EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.195


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dlat, dlon = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _round_the_globe(cells: Column) -> Column:
    """Longitude cells numbered 0 to 359 eastwards, so that those on either side of 180 degrees are neighbours."""
    return F.array_distinct(F.transform(cells, lambda c: F.pmod(c, F.lit(360))))


def nearest_outdoor(devices: DataFrame, radius_km: float) -> DataFrame:
    """(device_id, outdoor_id, distance_km) for each indoor device with an outdoor one in range."""
    located = devices.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cell_lat = F.floor(F.col("lat"))
    indoor = located.filter(F.coalesce(F.col("model"), F.lit("")) != OUTDOOR_MODEL).select(
        "device_id", "lat", "lon", cell_lat.alias("cell_lat"), F.pmod(F.floor(F.col("lon")), F.lit(360)).alias("cell_lon")
    )
    # Each outdoor device is offered to every cell within the radius around it.
    lat_span = int(math.ceil(radius_km / KM_PER_DEGREE))
    widest = F.cos(F.radians(F.greatest(F.abs(F.col("lat")) + lat_span, F.lit(0.0))))
    lon_span = F.least(F.lit(180), F.ceil(F.lit(radius_km / KM_PER_DEGREE) / F.greatest(widest, F.lit(1e-3))))
    outdoor = located.filter(F.col("model") == OUTDOOR_MODEL).select(
        F.col("device_id").alias("outdoor_id"),
        F.col("lat").alias("o_lat"),
        F.col("lon").alias("o_lon"),
        F.explode(F.sequence(cell_lat - lat_span, cell_lat + lat_span)).alias("cell_lat"),
        F.floor(F.col("lon")).alias("o_cell_lon"),
        lon_span.cast("int").alias("lon_span"),
    ).withColumn("cell_lon", F.explode(_round_the_globe(F.sequence(F.col("o_cell_lon") - F.col("lon_span"), F.col("o_cell_lon") + F.col("lon_span")))))
    pairs = indoor.join(outdoor, ["cell_lat", "cell_lon"]).withColumn(
        "distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    ).filter(F.col("distance_km") <= radius_km)
    closest = Window.partitionBy("device_id").orderBy("distance_km", "outdoor_id")
    return pairs.withColumn("rk", F.row_number().over(closest)).filter(F.col("rk") == 1).select(
        "device_id", "outdoor_id", "distance_km"
    )


def insulation_score(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Per indoor device: its outdoor reference, months compared, damping and insulation score.

    Every indoor device has a row.  Without a score, ``unscored`` says why:
    ``no_location``, ``no_outdoor_sensor`` within the radius, or
    ``no_common_month`` in which both temperatures vary.
    """
    devices = read_devices(spark, tables_dir)
    pairs = nearest_outdoor(devices, radius_km)
    monthly = (
        read_archive(spark, tables_dir)
        .filter(F.col("ts").isNotNull())
        .groupBy("device_id", F.date_trunc("month", "ts").alias("month"))
        .agg(F.stddev_samp("temperature_c").alias("spread"))
    )
    inside = monthly.select("device_id", "month", F.col("spread").alias("in_spread"))
    outside = monthly.select(F.col("device_id").alias("outdoor_id"), "month", F.col("spread").alias("out_spread"))
    compared = pairs.join(inside, "device_id").join(outside, ["outdoor_id", "month"])
    damping = compared.groupBy("device_id").agg(
        F.count(F.try_divide("in_spread", "out_spread")).alias("n_months"),
        F.median(F.try_divide("in_spread", "out_spread")).alias("damping"),
    )
    indoor = devices.filter(F.coalesce(F.col("model"), F.lit("")) != OUTDOOR_MODEL).select("device_id", "lat", "lon")
    scored = indoor.join(pairs, "device_id", "left").join(damping, "device_id", "left")
    score = F.when(F.col("damping").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.col("damping"))))
    reason = (
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_location"))
        .when(F.col("outdoor_id").isNull(), F.lit("no_outdoor_sensor"))
        .when(F.col("damping").isNull(), F.lit("no_common_month"))
    )
    return scored.select(
        "device_id", "outdoor_id", "distance_km", F.coalesce("n_months", F.lit(0)).alias("n_months"), "damping",
        score.alias("insulation_score"), reason.alias("unscored"))
