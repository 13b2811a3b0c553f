"""As-of join: the latest row of one series at or before each row of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflux.operators.sequences import fill_forward

CHUNK_MICROS = 3_600_000_000


def join_as_of(left: DataFrame, right: DataFrame, key: str, ts: str, values: Sequence[str], out: str, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """Add ``out``, a struct of ``ts`` and ``values`` from the latest row of ``right`` with the same ``key`` at or before ``ts``.

    It is null where there is no such row, or where ``key`` or ``ts`` is null.
    Among rows of one time the greatest ``values`` win, compared in their order,
    so repeated rows of ``right`` change nothing.

    Both sides are put in order together, in chunks of an hour by default, so
    that one busy key is spread over as many tasks as it has hours.  Only the
    last row of each chunk is carried on to the chunks after it.
    """
    both = F.col(key).isNotNull() & F.col(ts).isNotNull()
    known = F.struct(F.col(ts).alias("ts"), *values)
    row = F.struct(*[F.col(c) for c in left.columns])
    none = F.lit(None)
    mine = left.filter(both).select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), none.cast(right.select(known).schema[0].dataType).alias("_known"), row.alias("_row"))
    theirs = right.filter(both).select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), known.alias("_known"), none.cast(mine.schema["_row"].dataType).alias("_row"))
    # at one time, rows of ``right`` come first, the greatest last
    order = F.struct("_ts", F.col("_known").isNull().alias("asks"), "_known")
    series = mine.unionAll(theirs).withColumns({"_order": order, "_chunk": F.floor(F.unix_micros("_ts") / F.lit(chunk_micros))})
    filled = fill_forward(series, ["_key"], "_chunk", "_order", "_known", "_latest").filter(F.col("_row").isNotNull())
    found = filled.select("_row.*", F.col("_latest").alias(out))
    return found.unionByName(left.filter(~both).withColumn(out, none.cast(found.schema[out].dataType)))
