"""Shares of a metric within a group, as percentage charts display them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share(value: str, within: Sequence[str] = ()) -> Column:
    """``100 * value / sum(value)`` over the rows sharing ``within`` (all rows when empty).

    Meant for aggregated rows: the window then spans a handful of buckets, not
    raw readings.  NULL when the group's total is zero.
    """
    total = F.sum(value).over(Window.partitionBy(*within))
    return F.try_divide(100.0 * F.col(value), total)
