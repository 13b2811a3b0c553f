"""Exact medians of values with unbounded distinct counts, in bounded memory.

Spark's exact ``median`` keeps a value-to-count map per group, which is small
for measures at 0.1 resolution but as large as the group when every value is
distinct (for example publish lags in microseconds).  This operator gets the
same exact result in two passes:

1. per group, the row count and an approximate bracket ``[lo, hi]`` around the
   middle rank (``percentile_approx`` with a guaranteed rank error);
2. per group, the number of values below ``lo`` and the counts of the distinct
   values inside the bracket, whose running sum locates the two middle values.

Only the bracket (a small fraction of a group) is ever ordered.  A group whose
bracket misses the middle ranks, which the rank guarantee rules out, is
recomputed with the whole range as its bracket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflux.session import materialize

ACCURACY = 10_000
# Up to this many groups, their brackets are sent to every task and the values stay where they are.
MAX_BROADCAST_GROUPS = 200_000


def _join_on(keys: Sequence[str]):
    return lambda left, right: [left[k].eqNullSafe(right[k]) for k in keys]


def _locate(values: DataFrame, brackets: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median per group from brackets (keys, n, lo, hi); NULL lo/hi mean unbounded."""
    b = brackets.alias("b")
    v = values.alias("v")
    joined = v.join(b, _join_on(keys)(v, b)).select(
        *[F.col(f"b.{k}").alias(k) for k in keys], F.col(f"v.{value}").alias("x"), "b.lo", "b.hi"
    )
    below = F.col("lo").isNotNull() & (F.col("x") < F.col("lo"))
    inside = (F.col("lo").isNull() | (F.col("x") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("x") <= F.col("hi")))
    n_below = joined.groupBy(*keys).agg(F.count_if(below).alias("n_below"))
    counts = joined.filter(inside).groupBy(*keys, "x").agg(F.count("*").alias("c"))
    order = Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("c").over(order))
    nb, st = n_below.alias("nb"), brackets.alias("st")
    ranks = nb.join(st, _join_on(keys)(nb, st)).select(
        *[F.col(f"st.{k}").alias(k) for k in keys],
        "nb.n_below",
        F.floor((F.col("st.n") - 1) / 2).alias("k1"),
        F.ceil((F.col("st.n") - 1) / 2).alias("k2"),
    )
    rk, ra = ranks.alias("rk"), ranked.alias("ra")
    located = ra.join(rk, _join_on(keys)(ra, rk)).select(
        *[F.col(f"rk.{k}").alias(k) for k in keys], "ra.x",
        (F.col("rk.n_below") + F.col("ra.upto")).alias("cum"),
        (F.col("rk.n_below") + F.col("ra.upto") - F.col("ra.c")).alias("before"),
        "rk.k1", "rk.k2",
    )
    hit1 = (F.col("before") <= F.col("k1")) & (F.col("k1") < F.col("cum"))
    hit2 = (F.col("before") <= F.col("k2")) & (F.col("k2") < F.col("cum"))
    return located.groupBy(*keys).agg(
        ((F.min(F.when(hit1, F.col("x"))) + F.min(F.when(hit2, F.col("x")))) / 2).alias("median")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """One row per group of ``keys`` with ``median``: the exact median of ``value``.

    ``df`` should be cheap to read more than once (a stored table or a
    materialized result), as it is scanned by each pass.  The mean of the two middle values for an even count; NULL values are
    ignored.  Groups are matched null-safely, so a NULL key is a group.
    """
    spark = df.sparkSession
    values = df.select(*keys, value).filter(F.col(value).isNotNull())
    margin = 3.0 / accuracy
    fractions = F.array(F.lit(max(0.0, 0.5 - margin)), F.lit(min(1.0, 0.5 + margin)))
    brackets = values.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx(value, fractions, accuracy).alias("br")
    ).select(*keys, "n", F.col("br")[0].alias("lo"), F.col("br")[1].alias("hi"))
    # Both small tables (one row per group) are stored once, because each is
    # read by more than one later step.
    brackets = materialize(spark, brackets, "median_brackets")
    send = F.broadcast if brackets.count() <= MAX_BROADCAST_GROUPS else (lambda df: df)
    first = materialize(spark, _locate(values, send(brackets), keys, value), "median_first_pass")
    found = first.filter(F.col("median").isNotNull())
    bk, fm = brackets.alias("bk"), found.alias("fm")
    missed = bk.join(fm, _join_on(keys)(bk, fm), "left_anti")
    unbounded = missed.select(*keys, "n", *[F.lit(None).cast("double").alias(c) for c in ("lo", "hi")])
    retried = _locate(values, send(unbounded), keys, value)
    return found.unionByName(retried)
