"""Rows in one global order, each beside the rows before and after it, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys looked at per range when choosing where ranges begin; this bounds what the driver gets.
KEYS_PER_RANGE = 40
BEHIND, OWN, AHEAD = -1, 0, 1


def _range_of(key: Column, bounds: list[Column], low: int, high: int) -> Column:
    """Number of bounds not above ``key``, found by halving."""
    if low == high:
        return F.lit(low)
    mid = (low + high) // 2
    return F.when(key < bounds[mid], _range_of(key, bounds, low, mid)).otherwise(_range_of(key, bounds, mid + 1, high))


def in_order(df: DataFrame, key: list[Column], ring: bool = False) -> DataFrame:
    """Deal ``df`` into key ranges, sorted within, with copies of the rows on either side of each range.

    Adds ``_range`` and ``_edge``: -1 for a copy of the row before the range, 0
    for the range's own rows, 1 for a copy of the row after it.  With ``ring``
    the last row is followed by the first.  ``key`` should be unique; of rows
    with equal keys at the edge of a range, several copies may come along.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_key", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)]))
    keys = keyed.select("_key")
    fields = keyed.schema["_key"].dataType
    # the sample only decides where ranges begin; every row lands in one
    seen = keys.sample(fraction=min(1.0, KEYS_PER_RANGE * tasks / max(1, keys.count())), seed=1).distinct().collect()
    seen = sorted((r[0] for r in seen), key=lambda k: [(v is not None, v) for v in k])
    starts = [seen[i * len(seen) // tasks] for i in range(1, tasks)] if seen else []
    bounds = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(k, fields)]) for k in starts]
    dealt = keyed.withColumn("_range", _range_of(F.col("_key"), bounds, 0, len(bounds)))
    # two rows per range at most, so the driver may hold them and every task gets them
    ends = sorted(dealt.groupBy("_range").agg(F.min("_key"), F.max("_key")).collect(), key=lambda r: r[0])
    copies = [(ends[i][0], ends[i][1], ends[i - 1][0], AHEAD) for i in range(len(ends)) if i or ring]
    copies += [(ends[i - 1][0], ends[i - 1][2], ends[i][0], BEHIND) for i in range(len(ends)) if i or ring]
    edges = spark.createDataFrame(copies, f"_of int, _at {fields.simpleString()}, _to int, _side int")
    edges = edges.groupBy("_of", "_at").agg(F.collect_list(F.struct("_to", "_side")).alias("_copies"))
    found = dealt.join(F.broadcast(edges), (F.col("_range") == F.col("_of")) & F.col("_key").eqNullSafe(F.col("_at")), "left")
    own = F.array(F.struct(F.col("_range").alias("_to"), F.lit(OWN).alias("_side")))
    placed = found.withColumn("_place", F.explode(F.when(F.col("_copies").isNull(), own).otherwise(F.concat(own, F.col("_copies")))))
    placed = placed.withColumns({"_range": F.col("_place._to"), "_edge": F.col("_place._side")}).drop("_place", "_copies", "_of", "_at")
    return placed.repartitionByRange(tasks, "_range").sortWithinPartitions("_range", "_edge", "_key").drop("_key")
