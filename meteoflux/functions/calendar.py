"""Temperature bin, calendar parts and meteorological-style seasons.

Calendar parts are those of the timestamp in the session zone (UTC).  Season
labels are the dashboard's Italian names, decided by month and day:

    Primavera  21 March     to 20 June
    Estate     21 June      to 20 September
    Autunno    21 September to 20 December
    Inverno    every other day, and a missing timestamp
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPRING, SUMMER, AUTUMN, WINTER = "Primavera", "Estate", "Autunno", "Inverno"
SEASONS = (SPRING, SUMMER, AUTUMN, WINTER)


def temp_bin(temperature: Column, size: int = 1) -> Column:
    """Lower edge of the temperature's bin of width ``size`` (so -0.1 is in -1)."""
    if int(size) != size or size <= 0:
        raise ValueError("bin size must be a positive integer")
    return (F.floor(temperature / F.lit(float(size))) * F.lit(int(size))).cast("bigint")


def season(ts: Column) -> Column:
    """Season label of a timestamp; ``Inverno`` for NULL."""
    month_day = F.month(ts) * 100 + F.dayofmonth(ts)
    return (
        F.when(month_day.between(321, 620), F.lit(SPRING))
        .when(month_day.between(621, 920), F.lit(SUMMER))
        .when(month_day.between(921, 1220), F.lit(AUTUMN))
        .otherwise(F.lit(WINTER))
    )


def with_calendar(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``month``, ``day`` (of month) and ``year`` of column ``ts``."""
    return df.withColumns(
        {"month": F.month(ts), "day": F.dayofmonth(ts), "year": F.year(ts)}
    )
