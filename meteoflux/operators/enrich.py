"""Enrichment of readings: temperature bin, calendar parts, season, day/night.

The same transform serves batch tables and streaming micro-batches: it is a
chain of projections with no shuffle and no Python step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.functions.calendar import season, temp_bin, with_calendar
from meteoflux.functions.solar import DEFAULT_LAT, DEFAULT_LON, add_day_night, add_day_night_at_site
from meteoflux.functions.timeparse import to_second

ENRICHED_COLUMNS = ("temp_bin", "month", "day", "year", "season", "day_night")


def enrich(
    df: DataFrame,
    ts: str = "ts",
    temperature: str = "temperature_c",
    bin_size: int = 1,
    lat: Column | float = DEFAULT_LAT,
    lon: Column | float = DEFAULT_LON,
    truncate: bool = True,
) -> DataFrame:
    """Add ``temp_bin, month, day, year, season, day_night``; other columns pass through.

    ``ts`` is first truncated to the whole second (the stored resolution), and
    every label is derived from that value.  ``lat``/``lon`` default to the
    dashboard's single site and may be columns for a fleet.
    """
    if truncate:
        df = df.withColumn(ts, to_second(F.col(ts)))
    df = df.withColumn("temp_bin", temp_bin(F.col(temperature), bin_size))
    df = with_calendar(df, ts)
    df = df.withColumn("season", season(F.col(ts)))
    if isinstance(lat, Column) or isinstance(lon, Column):
        return add_day_night(df, ts, lat, lon)
    return add_day_night_at_site(df, ts, lat, lon)


def with_labels(
    df: DataFrame,
    ts: str = "ts",
    temperature: str = "temperature_c",
    bin_size: int = 1,
    day_night: bool = True,
) -> DataFrame:
    """Add the labels the dashboard panels group by, keeping ``ts`` as stored.

    Labels already present (for example stored by a snapshot job) are reused
    rather than computed again.
    """
    wanted = {
        "temp_bin": temp_bin(F.col(temperature), bin_size),
        "season": season(F.col(ts)),
        "year": F.year(ts),
    }
    df = df.withColumns({k: v for k, v in wanted.items() if k not in df.columns})
    if day_night and "day_night" not in df.columns:
        df = add_day_night_at_site(df, ts)
    return df
