"""Top terms per parent bucket, with the remaining terms merged into "Other"."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OTHER = "Other"


def top_terms_other(
    counts: DataFrame,
    parent: Sequence[str],
    term: str,
    metric: str = "n",
    size: int = 3,
    other: str = OTHER,
) -> DataFrame:
    """Keep the ``size`` largest terms of each parent bucket; merge the rest.

    ``counts`` is already aggregated to one row per (parent, term) with an
    additive ``metric``, so the ranking window and the second aggregation run on
    the small aggregate, never on raw rows.  Ties rank by term ascending.  The
    "Other" row exists only where some term was merged, so it is never empty.
    """
    order = Window.partitionBy(*parent).orderBy(F.col(metric).desc(), F.col(term).asc())
    labelled = counts.withColumn(
        term, F.when(F.row_number().over(order) <= size, F.col(term)).otherwise(F.lit(other))
    )
    return labelled.groupBy(*parent, term).agg(F.sum(metric).alias(metric))


def top_terms_and_rest(
    rows: DataFrame, parent: Sequence[str], term: str, order_by: Column, metrics: Mapping[str, Column], size: int, distinct: Mapping[str, str] | None = None
) -> DataFrame:
    """The first ``size`` terms of each parent bucket by any metric, and one row for all others together.

    ``order_by`` is an aggregate over a term's rows, greatest first, ties by term
    ascending; ``rank`` counts from 1.  The row of the rest has a null term and
    takes its ``metrics`` over its rows, not over its terms' results, so medians
    are right as well.  ``distinct`` names counts of distinct values of a column.
    A null term is never ranked; its rows are among the rest.

    The ranked terms, at most ``size`` per bucket, are looked up by every row.
    """
    order = Window.partitionBy(*parent).orderBy(F.desc("_by"), term)
    best = rows.filter(F.col(term).isNotNull()).groupBy(*parent, term).agg(order_by.alias("_by"))
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).drop("_by")
    placed = rows.join(best, [*parent, term], "left")
    rank = F.coalesce("rank", F.lit(size + 1))
    placed = placed.withColumns({"rank": rank, term: F.when(F.col("rank").isNotNull(), F.col(term))})
    keys = [*parent, "rank", term]
    out = placed.groupBy(*keys).agg(*[m.alias(name) for name, m in metrics.items()])
    for name, column in (distinct or {}).items():
        # counted apart, so that the values are spread over tasks and no median is kept for each of them
        counts = placed.select(*keys, column).distinct().groupBy(*parent, "rank").agg(F.count(column).alias(name))
        out = out.join(counts, [*parent, "rank"])
    return out
