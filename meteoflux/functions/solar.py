"""Sunrise, sunset and the day/night label, as built-in Spark expressions.

The sun is taken to rise or set when its upper limb crosses -0.833 degrees of
altitude.  Its position uses the low-precision equations of Meeus,
*Astronomical Algorithms* (2nd ed., chapters 15, 25 and 28), evaluated once at
local noon of the site's solar date.  The solar date of an instant is the UTC
date of ``ts + lon / 15 hours``; sunrise and sunset are UTC instants to the
second and may fall on a neighbouring UTC date.  Where the sun stays above or
below the horizon all day both are NULL.

The expressions are staged as named columns so the plan computes each
intermediate once per row instead of repeating it inside a large expression
tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default site of the single-sensor dashboard (degrees north, degrees east).
DEFAULT_LAT = 37.5079
DEFAULT_LON = 15.0830

# Altitude of the sun's upper limb at sunrise and sunset, with refraction.
HORIZON_DEG = 90.833
# Days from 1970-01-01 to the J2000.0 epoch date, 2000-01-01.
J2000_DAY = 10957
SECONDS_PER_DAY = 86400

DAY, NIGHT, UNKNOWN = "giorno", "notte", "unknown"


def _rad(c: Column) -> Column:
    return F.radians(c)


def solar_day_number(ts: Column, lon: Column) -> Column:
    """Days since 1970-01-01 of the local mean solar date of ``ts``."""
    seconds = F.unix_micros(ts) / F.lit(1e6) + lon * F.lit(240.0)
    return F.floor(seconds / F.lit(float(SECONDS_PER_DAY)))


def add_sun_events(
    df: DataFrame,
    day_number: str,
    lat: Column,
    lon: Column,
    sunrise: str = "sunrise",
    sunset: str = "sunset",
) -> DataFrame:
    """Add UTC ``sunrise`` and ``sunset`` for solar day ``day_number`` at (lat, lon)."""
    p = "__sun_"
    n = F.col(day_number).cast("double")
    t = F.col(p + "t")
    staged = df.withColumn(p + "lat", lat.cast("double")).withColumn(p + "lon", lon.cast("double"))
    lat_c, lon_c = F.col(p + "lat"), F.col(p + "lon")
    staged = staged.withColumn(p + "t", (n - F.lit(float(J2000_DAY)) - lon_c / 360.0) / 36525.0)
    staged = staged.withColumns(
        {
            p + "l0": 280.46646 + t * (36000.76983 + 0.0003032 * t),
            p + "m": 357.52911 + t * (35999.05029 - 0.0001537 * t),
            p + "e": 0.016708634 - t * (0.000042037 + 0.0000001267 * t),
            p + "om": 125.04 - 1934.136 * t,
        }
    )
    l0, m, e, om = (F.col(p + k) for k in ("l0", "m", "e", "om"))
    staged = staged.withColumns(
        {
            p + "lam": l0
            + F.sin(_rad(m)) * (1.914602 - t * (0.004817 + 0.000014 * t))
            + F.sin(_rad(2 * m)) * (0.019993 - 0.000101 * t)
            + 0.000289 * F.sin(_rad(3 * m))
            - 0.00569
            - 0.00478 * F.sin(_rad(om)),
            p + "eps": 23.439291 - 0.0130042 * t + 0.00256 * F.cos(_rad(om)),
        }
    )
    lam, eps = F.col(p + "lam"), F.col(p + "eps")
    staged = staged.withColumns(
        {
            p + "dec": F.asin(F.sin(_rad(eps)) * F.sin(_rad(lam))),
            p + "y": F.pow(F.tan(_rad(eps / 2)), 2),
        }
    )
    dec, y = F.col(p + "dec"), F.col(p + "y")
    l0r, mr = _rad(l0), _rad(m)
    staged = staged.withColumns(
        {
            # Equation of time, minutes.
            p + "eot": 4
            * F.degrees(
                y * F.sin(2 * l0r)
                - 2 * e * F.sin(mr)
                + 4 * e * y * F.sin(mr) * F.cos(2 * l0r)
                - 0.5 * y * y * F.sin(4 * l0r)
                - 1.25 * e * e * F.sin(2 * mr)
            ),
            p + "cosh": (F.cos(_rad(F.lit(HORIZON_DEG))) - F.sin(_rad(lat_c)) * F.sin(dec))
            / (F.cos(_rad(lat_c)) * F.cos(dec)),
        }
    )
    cosh, eot = F.col(p + "cosh"), F.col(p + "eot")
    # Hour angle in degrees; NULL when the sun never crosses the horizon altitude.
    staged = staged.withColumn(p + "ha", F.when(F.abs(cosh) <= 1.0, F.degrees(F.acos(cosh))))
    ha = F.col(p + "ha")
    midnight = F.col(day_number).cast("bigint") * F.lit(SECONDS_PER_DAY)
    rise = midnight + F.round(60 * (720 - 4 * (lon_c + ha) - eot)).cast("bigint")
    set_ = midnight + F.round(60 * (720 - 4 * (lon_c - ha) - eot)).cast("bigint")
    staged = staged.withColumns({sunrise: F.timestamp_seconds(rise), sunset: F.timestamp_seconds(set_)})
    return staged.drop(*[c for c in staged.columns if c.startswith(p)])


def sun_events(df: DataFrame, day_number: str, lat: float, lon: float) -> DataFrame:
    """``add_sun_events`` for one fixed site."""
    return add_sun_events(df, day_number, F.lit(float(lat)), F.lit(float(lon)))


def add_day_night(
    df: DataFrame,
    ts: str = "ts",
    lat: Column | float = DEFAULT_LAT,
    lon: Column | float = DEFAULT_LON,
    out: str = "day_night",
) -> DataFrame:
    """Add ``giorno`` between sunrise and sunset (both inclusive), else ``notte``.

    ``unknown`` when ``ts`` or the coordinates are NULL, or when the sun does not
    rise or set on that solar date (polar day or night).
    """
    lat_c = lat if isinstance(lat, Column) else F.lit(float(lat))
    lon_c = lon if isinstance(lon, Column) else F.lit(float(lon))
    p = "__dn_"
    staged = df.withColumn(p + "n", solar_day_number(F.col(ts), lon_c))
    staged = add_sun_events(staged, p + "n", lat_c, lon_c, p + "rise", p + "set")
    rise, set_ = F.col(p + "rise"), F.col(p + "set")
    label = (
        F.when(F.col(ts).isNull() | rise.isNull() | set_.isNull(), F.lit(UNKNOWN))
        .when(F.col(ts).between(rise, set_), F.lit(DAY))
        .otherwise(F.lit(NIGHT))
    )
    return staged.withColumn(out, label).drop(p + "n", p + "rise", p + "set")


# Solar days covered by the sun table used for one fixed site: 1900-01-01 to
# 2199-12-31, about 110,000 rows, so broadcasting it has a fixed size bound.
TABLE_FIRST_DAY = -25567
TABLE_LAST_DAY = 84005


_SUN_TABLES: dict = {}


def sun_table(spark, lat: float, lon: float, first_day: int = TABLE_FIRST_DAY, last_day: int = TABLE_LAST_DAY) -> DataFrame:
    """Sunrise and sunset of one site for every solar day number in a range.

    The table is small and depends only on the site, so it is computed once per
    session and kept in memory; a lost copy is recomputed from its definition.
    """
    key = (spark.sparkContext.applicationId, float(lat), float(lon), first_day, last_day)
    table = _SUN_TABLES.get(key)
    if table is None:
        days = spark.range(first_day, last_day + 1, numPartitions=1).select(F.col("id").alias("__day_n"))
        table = add_sun_events(days, "__day_n", F.lit(float(lat)), F.lit(float(lon)), "__day_rise", "__day_set").cache()
        _SUN_TABLES[key] = table
    return table


def add_day_night_at_site(
    df: DataFrame, ts: str = "ts", lat: float = DEFAULT_LAT, lon: float = DEFAULT_LON, out: str = "day_night"
) -> DataFrame:
    """``add_day_night`` for one fixed site, by lookup instead of per-row trigonometry.

    The site's sunrise and sunset for every solar day from 1900 to 2199 form a
    small table that is broadcast and joined on the solar day, which costs
    about a third of evaluating the solar equations on every row.  Only times
    outside that span are put through the equations one by one.
    """
    lat_c, lon_c = F.lit(float(lat)), F.lit(float(lon))
    table = F.broadcast(sun_table(df.sparkSession, lat, lon))
    keyed = df.withColumn("__day_n", solar_day_number(F.col(ts), lon_c))
    joined = keyed.join(table, "__day_n", "left")
    # a NULL day makes the equations skip the rows that the table answers
    outside = F.when(~F.col("__day_n").between(TABLE_FIRST_DAY, TABLE_LAST_DAY), F.col("__day_n"))
    joined = add_sun_events(joined.withColumn("__day_x", outside), "__day_x", lat_c, lon_c, "__day_x_rise", "__day_x_set")
    rise, set_ = F.coalesce("__day_rise", "__day_x_rise"), F.coalesce("__day_set", "__day_x_set")
    label = (
        F.when(F.col(ts).isNull() | rise.isNull() | set_.isNull(), F.lit(UNKNOWN))
        .when(F.col(ts).between(rise, set_), F.lit(DAY))
        .otherwise(F.lit(NIGHT))
    )
    added = [c for c in joined.columns if c.startswith("__day_")]
    return joined.withColumn(out, label).drop(*added)


def day_night(df: DataFrame, ts: str = "ts") -> DataFrame:
    """``add_day_night`` at the default site."""
    return add_day_night_at_site(df, ts)
