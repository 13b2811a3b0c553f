"""Ordered scans over each device's series, split so that no device is one task.

A window partitioned by device alone sends a device's whole history to one
task, and one device may hold a third of all rows.  These operators partition
by (device, chunk) instead, where the chunk is a time slice such as the UTC day,
and stitch chunks together through a small per-chunk summary: only the summary
(one row per device and chunk) is ordered per device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(ts: Column) -> Column:
    """Chunk id of a timestamp: days since 1970-01-01 (UTC)."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: str,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered within each ``keys`` group by the sortable column ``order``
    (a struct for compound orders); ``chunk`` must be non-decreasing in that
    order.  The first row of a chunk takes its predecessor from the last row of
    the nearest earlier non-empty chunk of the same keys.
    """
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(order)
    staged = df.withColumn("__rn", F.row_number().over(in_chunk))
    for c in carry:
        staged = staged.withColumn(f"__lag_{c}", F.lag(c).over(in_chunk))
    last_of_chunk = (
        staged.groupBy(*keys, chunk)
        .agg(F.max(F.struct(F.col(order).alias("o"), *[F.col(c) for c in carry])).alias("__last"))
    )
    across = Window.partitionBy(*keys).orderBy(chunk)
    carried = last_of_chunk.select(*keys, chunk, F.lag("__last").over(across).alias("__carry"))
    joined = staged.join(carried, list(keys) + [chunk], "left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("__rn") == 1, F.col(f"__carry.{c}")).otherwise(F.col(f"__lag_{c}")),
        )
    return joined.drop("__rn", "__carry", *[f"__lag_{c}" for c in carry])


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: str,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, across chunks.

    ``value`` must be non-decreasing along the order wherever it is set (for
    example the start time of the run a row belongs to), so each chunk's latest
    value is its maximum.
    """
    upto = (
        Window.partitionBy(*keys, chunk)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    staged = df.withColumn("__within", F.last(value, ignorenulls=True).over(upto))
    per_chunk = staged.groupBy(*keys, chunk).agg(F.max(value).alias("__chunk_last"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        *keys, chunk, F.last("__chunk_last", ignorenulls=True).over(earlier).alias("__carry")
    )
    joined = staged.join(carried, list(keys) + [chunk], "left")
    return joined.withColumn(out, F.coalesce("__within", "__carry")).drop("__within", "__carry")
