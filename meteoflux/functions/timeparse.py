"""Parsing of the two timestamp formats the feeds carry.

* History exports: local wall-clock minutes ``yyyy-MM-dd HH:mm`` in the export
  app's zone.  A skipped daylight-saving hour maps forward into the later offset
  and a repeated hour takes its first occurrence, as java.time resolves them.
* Topic messages: ISO-8601 instants, ``yyyy-MM-dd`` then ``T`` or a space, hours
  and minutes, optional seconds and fraction, optional ``Z``.

Both return NULL for anything else, never the current date.  They assume the
session time zone is UTC (see ``meteoflux.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?Z?$"
)
HISTORY_ZONE = "Europe/Rome"


def local_minute_to_utc(text: Column, zone: str = HISTORY_ZONE) -> Column:
    """UTC instant of a local ``yyyy-MM-dd HH:mm`` wall-clock time, else NULL."""
    local = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm"))
    return F.when(text.rlike(HISTORY_PATTERN), F.to_utc_timestamp(local, zone))


def iso_instant(text: Column, truncate_to_second: bool = True) -> Column:
    """UTC instant of an ISO-8601 text, optionally keeping its fraction.

    One anchored pattern test validates the shape; the fields then sit at fixed
    positions, so they are cut out with substrings rather than more regular
    expressions.  The calendar check (no 30 February) is the parser's.
    """
    seconds = F.when(F.substring(text, 17, 1) == ":", F.substring(text, 18, 2)).otherwise(F.lit("00"))
    whole = F.try_to_timestamp(
        F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 5), F.lit(":"), seconds),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    )
    if not truncate_to_second:
        fraction = F.regexp_extract(text, ISO_PATTERN, 6)
        micros = F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint")
        whole = F.timestamp_micros(F.unix_micros(whole) + micros)
    return F.when(text.rlike(ISO_PATTERN), whole)


def to_second(ts: Column) -> Column:
    """The instant truncated to the whole second, the stored resolution of readings."""
    return F.date_trunc("second", ts)


def format_ts(ts: Column) -> Column:
    """UTC text ``yyyy-MM-dd HH:mm:ss`` of an instant, as the dashboard index stores it."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
