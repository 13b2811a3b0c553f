"""Readers of the corpus tables, and small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.sources.tables import table_path

#: One character of a word: everything but a blank and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or another corpus table from its parquet dataset."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly when the scan gives fewer tasks than the cluster runs at once."""
    wanted = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= wanted else df.repartition(wanted)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def refuse_clashes(df: DataFrame, added: Iterable[str]) -> None:
    """Raise if ``df`` already has a column that an operator is about to add."""
    taken = sorted({c.lower() for c in df.columns} & {c.lower() for c in added})
    if taken:
        raise ValueError(f"rename these columns first, the result needs their names: {', '.join(taken)}")


def require_whole_number(df: DataFrame, key: str) -> None:
    """Raise unless ``key`` is a column of whole numbers."""
    if not isinstance(df.schema[key].dataType, T.IntegralType):
        raise ValueError(f"{key} must hold whole numbers, not {df.schema[key].dataType.simpleString()}")
