"""Numeric histograms in one or more dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from meteoflux.operators.buckets import decimal_floor


def histogram(
    df: DataFrame,
    widths: Mapping[str, float],
    metrics: Sequence[Column],
    by: Sequence[str] = (),
    suffix: str = "_bucket",
) -> DataFrame:
    """Group by the lower edge of each column's bucket (decimal-safe) and ``by``.

    ``widths`` maps a column to its bucket width; each bucket column is named
    ``<column><suffix>``.  Only non-empty buckets are returned.
    """
    buckets = [decimal_floor(df[c], w).alias(f"{c}{suffix}") for c, w in widths.items()]
    return df.groupBy(*by, *buckets).agg(*metrics)
