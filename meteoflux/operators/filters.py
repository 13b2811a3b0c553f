"""Time-range and attribute filters, as the dashboard's time picker and filter bar apply them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflux.operators.enrich import with_labels


def _in_range(df: DataFrame, ts: str, start: Column | None, end: Column | None, partitioned: bool) -> DataFrame:
    """Rows with ``start <= ts < end``; a missing bound is open, and a NULL time never matches.

    Plain comparisons on the stored column reach the parquet scan as pushed
    filters.  Stored readings tables are ``partitioned`` by the UTC ``year`` and
    ``month`` of that time: bounds on those let the scan skip whole partitions.
    Columns that are merely called so are not looked at.
    """
    df = df.filter(F.col(ts).isNotNull())
    months = F.col("year") * 12 + F.col("month") if partitioned else None
    month_of = lambda t: F.year(t) * 12 + F.month(t)
    if start is not None:
        df = df.filter(F.col(ts) >= start)
        df = df.filter(months >= month_of(start)) if partitioned else df
    if end is not None:
        df = df.filter(F.col(ts) < end)
        df = df.filter(months <= month_of(end)) if partitioned else df
    return df


def between(df: DataFrame, start: str | None = None, end: str | None = None, ts: str = "ts", partitioned: bool = False) -> DataFrame:
    """Rows with ``start <= ts < end`` (UTC texts); without a bound, that side is open.

    Set ``partitioned`` for a table that is partitioned by the UTC year and month of ``ts``.
    """
    instant = lambda t: None if t is None else F.to_timestamp(F.lit(t))
    return _in_range(df, ts, instant(start), instant(end), partitioned)


def last(df: DataFrame, duration: str, now: str, ts: str = "ts", partitioned: bool = False) -> DataFrame:
    """Rows of the ``duration`` (such as ``'7 days'``) before an explicit ``now``, never the clock."""
    end = F.to_timestamp(F.lit(now))
    return _in_range(df, ts, end - F.expr(f"interval {duration}"), end, partitioned)


def where(
    df: DataFrame,
    seasons: Iterable[str] | None = None,
    years: Iterable[int] | None = None,
    day_night: Iterable[str] | None = None,
    predicate: Column | None = None,
    ts: str = "ts",
) -> DataFrame:
    """Rows whose season, UTC year and day/night label are in the given sets.

    An empty or omitted set does not filter; ``predicate`` is any extra
    condition.  Adds ``season``, ``year`` and ``day_night`` (and ``temp_bin``).
    A year set also becomes a time range, so the bound reaches the scan.
    """
    years = sorted(set(years or ()))
    if years:
        df = between(df, f"{years[0]:04d}-01-01 00:00:00", f"{years[-1] + 1:04d}-01-01 00:00:00", ts)
    labelled = with_labels(df, ts)
    if seasons:
        labelled = labelled.filter(F.col("season").isin(list(seasons)))
    if years:
        labelled = labelled.filter(F.col("year").isin(years))
    if day_night:
        labelled = labelled.filter(F.col("day_night").isin(list(day_night)))
    if predicate is not None:
        labelled = labelled.filter(predicate)
    return labelled
