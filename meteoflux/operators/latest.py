"""Latest reading per group, ties broken by the measures, values from one row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, by: Sequence[str] = (), order: Sequence[str] = ("ts", "temperature_c", "humidity_pct")) -> DataFrame:
    """The row with the greatest ``order`` tuple in each group of ``by``.

    ``max`` over a struct is an ordinary aggregate, so each task keeps one
    candidate per group before the shuffle: a hot device costs no more than a
    small one, and all values come from the same row.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order])).alias("__best")
    grouped = df.groupBy(*by).agg(packed) if by else df.agg(packed)
    return grouped.select(*by, *[F.col(f"__best.{c}").alias(c) for c in order])
