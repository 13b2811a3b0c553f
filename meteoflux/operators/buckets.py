"""Time buckets and decimal-safe numeric buckets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_UNITS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second")
_MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}

# Scale used to compare measures stored at decimal resolution as exact integers.
DECIMAL_SCALE = 1_000_000


def parse_interval(interval: str) -> tuple[int, str]:
    """``'10 minutes'`` -> (10, 'minute'); ``'month'`` -> (1, 'month')."""
    m = re.fullmatch(r"\s*(?:(\d+)\s+)?([a-z]+?)s?\s*", interval.lower())
    if not m or m.group(2) not in CALENDAR_UNITS:
        raise ValueError(f"unsupported interval {interval!r}")
    return int(m.group(1) or 1), m.group(2)


def time_bucket(ts: Column, interval: str = "month") -> Column:
    """Start of the UTC bucket holding ``ts``.

    One calendar unit uses ``date_trunc`` (months and years are not fixed
    lengths; weeks start on Monday).  Multiples of fixed units are aligned to
    the epoch.
    """
    count, unit = parse_interval(interval)
    if count == 1:
        return F.date_trunc(unit, ts)
    if unit not in _MICROS:
        raise ValueError(f"multiples of {unit} are not supported")
    step = count * _MICROS[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def interval_literal(interval: str) -> str:
    """The ``sequence`` step of an interval, for generating empty buckets."""
    count, unit = parse_interval(interval)
    return f"{3 * count} month" if unit == "quarter" else f"{count} {unit}"


def decimal_floor(value: Column, width: float) -> Column:
    """Lower edge of ``value``'s bucket of ``width``, exact for decimal values.

    Both are scaled to integers first, so 0.3 with width 0.1 lands in 0.3, not
    0.2 as binary floating point would put it.
    """
    scaled = F.round(value * F.lit(float(DECIMAL_SCALE))).cast("bigint")
    step = int(round(width * DECIMAL_SCALE))
    if step <= 0:
        raise ValueError("bucket width must be positive")
    return (scaled - F.pmod(scaled, F.lit(step))).cast("double") / F.lit(float(DECIMAL_SCALE))
