"""Automatic bucket sizes the dashboard uses when a panel gives none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions.calendar import temp_bin
from meteoflux.operators.buckets import time_bucket
from meteoflux.sources.tables import read_archive

MAX_BUCKETS = 100
# Candidate time intervals, smallest first: (name, fixed length in seconds or None).
TIME_LADDER = (
    ("1 second", 1), ("5 seconds", 5), ("10 seconds", 10), ("30 seconds", 30),
    ("1 minute", 60), ("5 minutes", 300), ("10 minutes", 600), ("30 minutes", 1800),
    ("1 hour", 3600), ("3 hours", 10800), ("12 hours", 43200),
    ("day", None), ("week", None), ("month", None), ("year", None),
)


def _calendar_buckets(unit: str, lo: Column, hi: Column) -> Column:
    """Number of calendar buckets of ``unit`` touched from ``lo`` to ``hi``."""
    if unit == "day":
        return F.datediff(F.to_date(hi), F.to_date(lo)) + 1
    if unit == "week":
        return F.datediff(F.date_trunc("week", hi), F.date_trunc("week", lo)) / 7 + 1
    if unit == "month":
        return (F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo) + 1
    return F.year(hi) - F.year(lo) + 1


def time_choice(lo: Column, hi: Column) -> Column:
    """Smallest ladder interval giving at most ``MAX_BUCKETS`` buckets."""
    choice = None
    for name, seconds in TIME_LADDER:
        if seconds is None:
            n = _calendar_buckets(name, lo, hi)
        else:
            step = seconds * 1_000_000
            n = F.floor(F.unix_micros(hi) / step) - F.floor(F.unix_micros(lo) / step) + 1
        fits = n <= MAX_BUCKETS
        choice = F.when(fits, F.lit(name)) if choice is None else choice.when(fits, F.lit(name))
    return choice.otherwise(F.lit("year"))


def with_auto_interval(readings: DataFrame, by: Sequence[str] = (), out: str = "interval") -> DataFrame:
    """Add the automatic time interval of each group of ``by``, from its first reading to its last.

    The choice is a column, so readings are grouped and filled by it in one plan.
    """
    choice = readings.groupBy(*by).agg(time_choice(F.min("ts"), F.max("ts")).alias(out))
    return readings.join(choice, list(by)) if by else readings.crossJoin(F.broadcast(choice))  # one row


def bucket_by_choice(ts: Column, choice: Column) -> Column:
    """Start of the UTC bucket that holds ``ts``, for intervals given as a column of ladder names."""
    bucket = F.when(F.lit(False), ts)
    for name, _ in TIME_LADDER:
        bucket = bucket.when(choice == name, time_bucket(ts, name))
    return bucket


def step_of_choice(choice: Column) -> Column:
    """The length of an interval given by its ladder name, to count buckets with."""
    zero = F.lit(0)
    unit = lambda name: F.when(choice == name, F.lit(1)).otherwise(zero)
    seconds = zero
    for name, length in TIME_LADDER:
        seconds = F.when(choice == name, F.lit(length)).otherwise(seconds) if length else seconds
    return F.make_interval(unit("year"), unit("month"), unit("week"), unit("day"), zero, zero, seconds.cast("decimal(18,6)"))


def width_choice(lo: Column, hi: Column, minimum: float | None = None) -> Column:
    """Smallest width 1, 2 or 5 times a power of ten with range / width <= ``MAX_BUCKETS``."""
    span = (hi - lo).cast("double")
    exponent = F.floor(F.log10(span / MAX_BUCKETS))
    width = None
    for k in (-1, 0, 1):
        for mult in (1, 2, 5):
            w = F.lit(float(mult)) * F.pow(F.lit(10.0), exponent + k)
            fits = span / w <= MAX_BUCKETS * (1 + 1e-12)
            width = F.when(fits, w) if width is None else width.when(fits, w)
    width = F.when(span <= 0, F.lit(1.0)).otherwise(width)
    if minimum is not None:
        width = F.greatest(width, F.lit(float(minimum)))
    # Round to the 1-2-5 value to drop binary noise, then print it as plain decimal.
    exact = F.round(width, 12).cast("decimal(38,12)").cast("string")
    return F.regexp_replace(F.regexp_replace(exact, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def auto_buckets_of(readings: DataFrame) -> DataFrame:
    stats = readings.agg(
        F.min("ts").alias("ts_lo"), F.max("ts").alias("ts_hi"),
        F.min("temperature_c").alias("t_lo"), F.max("temperature_c").alias("t_hi"),
        F.min("humidity_pct").alias("h_lo"), F.max("humidity_pct").alias("h_hi"),
        F.min("temp_bin").alias("b_lo"), F.max("temp_bin").alias("b_hi"),
    )
    def row(field: str, lo: str, hi: str, choice: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            F.col(lo).cast("string").alias("lo"),
            F.col(hi).cast("string").alias("hi"),
            choice.alias("choice"),
        )

    rows = F.array(
        row("ts", "ts_lo", "ts_hi", time_choice(F.col("ts_lo"), F.col("ts_hi"))),
        row("temperature_c", "t_lo", "t_hi", width_choice(F.col("t_lo"), F.col("t_hi"))),
        row("humidity_pct", "h_lo", "h_hi", width_choice(F.col("h_lo"), F.col("h_hi"))),
        row("temp_bin", "b_lo", "b_hi", width_choice(F.col("b_lo"), F.col("b_hi"), minimum=1)),
    )
    return stats.select(F.inline(rows))


def auto_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic time interval and numeric widths for the stored readings.

    One aggregation pass gives each field's range; the choice is computed on
    that single row.
    """
    readings = read_archive(spark, tables_dir).filter(F.col("ts").isNotNull())
    return auto_buckets_of(readings.select("ts", "temperature_c", "humidity_pct", temp_bin(F.col("temperature_c")).alias("temp_bin")))
