"""Linear bridging of empty time buckets inside each series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_linear(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    values: Sequence[str],
    step: str | Column,
    position: Callable[[Column], Column] = F.unix_micros,
) -> DataFrame:
    """One row per bucket from each series' first to last non-empty bucket.

    ``df`` holds one aggregated row per (keys, bucket); a NULL key is a series
    like any other.  ``step`` is an interval such as ``'1 month'`` or
    ``'1 hour'``, or a column of intervals that depends on the keys.  Each bucket also stands for the empty ones up to the next,
    which get every value interpolated linearly in bucket start time (or in another
    ``position`` of the bucket) between the nearest known ones before and after, and ``is_filled`` true.  There is no
    extrapolation.  Windows partition by the series keys over aggregated
    buckets, whose number is bounded by the time span, not by the readings.
    """
    upward = Window.partitionBy(*keys).orderBy(bucket)
    so_far = upward.rowsBetween(Window.unboundedPreceding, 0)
    # The next known value is a running frame over descending buckets: a frame
    # reaching to unbounded following would be re-evaluated for every row.
    later = Window.partitionBy(*keys).orderBy(F.col(bucket).desc()).rowsBetween(Window.unboundedPreceding, -1)
    around = {"__next": F.lead(bucket).over(upward)}
    for v in values:
        known = F.when(F.col(v).isNotNull(), F.struct(F.col(v).cast("double").alias("v"), position(F.col(bucket)).cast("double").alias("t")))
        around |= {f"__{v}_before": F.last(known, ignorenulls=True).over(so_far), f"__{v}_after": F.last(known, ignorenulls=True).over(later)}
    every = F.expr(f"interval {step}") if isinstance(step, str) else step
    stretch = F.when(F.col("__next").isNull(), F.array(bucket)).otherwise(
        F.filter(F.sequence(F.col(bucket), F.col("__next"), every), lambda b: b < F.col("__next")))
    out = df.withColumns(around).withColumn("__bucket", F.explode(stretch))
    out = out.withColumn("is_filled", F.col("__bucket") != F.col(bucket))
    t = position(F.col("__bucket")).cast("double")
    for v in values:
        before, after = F.col(f"__{v}_before"), F.col(f"__{v}_after")
        between = before["v"] + (after["v"] - before["v"]) * F.try_divide(t - before["t"], after["t"] - before["t"])
        out = out.withColumn(v, F.when(~F.col("is_filled") & F.col(v).isNotNull(), F.col(v)).otherwise(between))
    return out.withColumn(bucket, F.col("__bucket")).select(*keys, bucket, *values, "is_filled")
