"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.session import materialize


def _to_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of every node to the smallest of them: those above the node (``upward``), or the others and itself."""
    near = edges.union(edges.select(F.col("b"), F.col("a"))) if upward else edges
    least = near.groupBy(F.col("a").alias("_node")).agg(F.least(F.min("b"), F.min("a")).alias("_least"))
    linked = near.join(least, F.col("a") == F.col("_node"))
    if upward:
        return linked.filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return linked.select("b", "_least").toDF("a", "b").union(least.toDF("a", "b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every node of ``edges`` (two columns of one type).

    Alternately hangs each node's larger and smaller neighbours on the smallest
    one until every node hangs on its root.  Neighbours are never gathered in
    one place, so a node may have any number of them.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    edges, before = materialize(spark, edges, "edges"), None
    while True:
        lifted = _to_smallest(edges, upward=True).distinct()
        edges = materialize(spark, _to_smallest(lifted, upward=False).filter("a > b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
