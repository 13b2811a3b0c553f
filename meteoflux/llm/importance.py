"""Resampling of documents by importance, so that what is drawn resembles a target collection.

Words are hashed into a fixed number of buckets.  A bucket is worth the
logarithm of how much more often the target uses it than the documents do; a
document weighs the mean worth of its words.  Adding random noise of the right
shape to the weights turns the highest sums into a weighted sample without
replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.batches import text_slices
from meteoflux.llm.tables import read_corpus_table, refuse_clashes, spread
from meteoflux.session import materialize

N_BUCKETS = 10_000
#: Percent of the eligible documents that are drawn, and the words that make a document eligible.
PERCENT, LEAST_WORDS = 10, 20
SEED = 2024
#: Letters, digits and everything beyond ASCII, in lower-cased UTF-8.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_KNOWN_WORDS = 1 << 20
#: Pivots of one round of the selection.
_PIVOTS = 24


class _WordBuckets(dict):
    """Buckets of the words met so far in this worker."""

    def __init__(self, n_buckets: int):
        self.n_buckets = n_buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        bucket = self[word] = crc32(word) % self.n_buckets
        return bucket


def _features(text: bytes | None, buckets: _WordBuckets, max_words: int) -> tuple[np.ndarray, int]:
    """Bucket of every run of 1 to ``max_words`` words of a text, and its number of words."""
    words = _WORDS.findall((text or b"").lower())  # bytes.lower changes A-Z only
    runs = words
    for k in range(2, max_words + 1):
        runs = runs + [b" ".join(words[i : i + k]) for i in range(len(words) - k + 1)]
    return np.fromiter(map(buckets.__getitem__, runs), np.int64, len(runs)), len(words)


def bucket_counts(df: DataFrame, text: str, n_buckets: int = N_BUCKETS, max_words: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Tasks add up their own texts first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _WordBuckets(n_buckets), np.zeros(n_buckets, dtype=np.int64)
        for batch in text_slices(batches, "text"):
            for t in batch.column("text").to_pylist():
                total += np.bincount(_features(t, buckets, max_words)[0], minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = spread(df.select(F.col(text).cast("binary").alias("text")))
    out = np.zeros(n_buckets, dtype=np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target; one is added to every count."""
    ours, theirs = documents.astype(float), target.astype(float)
    n = len(ours)
    ratio = ((theirs + 1) * (ours.sum() + n)) / ((ours + 1) * (theirs.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_texts(df: DataFrame, text: str, gains: np.ndarray, max_words: int = 1) -> DataFrame:
    """Replace ``text`` by ``n_features``, ``n_words`` and ``weight``, the floored mean gain of the text's features.

    Other columns pass through.  Null and empty texts have no features and weigh 0.
    """
    refuse_clashes(df, ["n_features", "n_words", "weight"])
    sent = df.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worth = sent.value
        buckets = _WordBuckets(len(worth))
        for batch in text_slices(batches, text):
            sizes, weights = [], []
            for t in batch.column(text).to_pylist():
                found, words = _features(t, buckets, max_words)
                sizes.append((len(found), words))
                weights.append(int(worth[found].sum()) // max(1, len(found)))
            added = [pa.array([s[0] for s in sizes], pa.int64()), pa.array([s[1] for s in sizes], pa.int64()), pa.array(weights, pa.int64())]
            rest = batch.drop_columns(text)
            yield pa.RecordBatch.from_arrays([*rest.columns, *added], [*rest.schema.names, "n_features", "n_words", "weight"])

    rows = spread(df.withColumn(text, F.col(text).cast("binary")))
    kept = [f for f in rows.schema.fields if f.name != text]
    return rows.mapInArrow(weigh, T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in ("n_features", "n_words", "weight"))]))


def _literal(key: Row, kind: T.StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, kind.fields)])


def kth_smallest(df: DataFrame, key: str, k: int) -> Row:
    """The k-th smallest value, counted from 1, of a struct column without null structs.

    Every round takes a few random keys of the range in question and counts the
    rows below, at and between them, until one of them is the k-th.  Only these
    keys and counts reach the driver, whatever the table's size.
    """
    kind = df.schema[key].dataType
    inside, left, turn = df.select(key), k, 0
    while True:
        drawn = inside.orderBy(F.xxhash64(key, F.lit(turn)), key).limit(_PIVOTS).distinct().orderBy(key)
        pivots = [r[0] for r in drawn.collect()]
        if not pivots:
            raise ValueError(f"there are fewer than {k} rows")
        marks = F.array(*[_literal(p, kind) for p in pivots])
        place = F.size(F.filter(marks, lambda p: p < F.col(key)))
        sizes = {(r[0], r[1]): r[2] for r in inside.groupBy(place, F.array_contains(marks, F.col(key))).count().collect()}
        for i in range(len(pivots) + 1):
            if left <= sizes.get((i, False), 0):
                if i:
                    inside = inside.filter(F.col(key) > _literal(pivots[i - 1], kind))
                if i < len(pivots):
                    inside = inside.filter(F.col(key) < _literal(pivots[i], kind))
                break
            left -= sizes.get((i, False), 0)
            if left <= sizes.get((i, True), 0):
                return pivots[i]
            left -= sizes.get((i, True), 0)
        else:
            raise ValueError(f"there are fewer than {k} rows")
        turn += 1


def number_in_order(df: DataFrame, order: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``, from 1 in ascending ``order`` over the whole table; ranges are sorted apart and then numbered on."""
    ranged = df.repartitionByRange(order).sortWithinPartitions(order).withColumn("_at", F.monotonically_increasing_id())
    # stored, because a range cut anew might hold other rows
    ranged = materialize(df.sparkSession, ranged, "ranges")
    sizes = ranged.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_start"))  # a row per range
    place = F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    return ranged.join(F.broadcast(starts), F.shiftright("_at", 33) == F.col("_range")).withColumn(rank, place).drop("_at", "_range", "_start")


def draw_by_weight(df: DataFrame, key: str, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Add ``score``, the weight with noise that ``key`` and ``seed`` decide, and ``rank`` from 1 of the rows drawn; null for others.

    Draws ``percent`` of the rows with at least ``least_words`` words: those of
    highest score, ties to the smaller key.  Rows with one key and score are
    told apart at random.  A null key counts as empty text in the noise and
    comes before all others.  Keeps all columns of ``df``, which should be
    narrow: it is stored once.
    """
    refuse_clashes(df, ["score", "rank"])
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = df.withColumn("score", (F.col("weight") + noise).cast("long"))
    scored = scored.withColumn("_key", F.struct((-F.col("score")).alias("high"), F.col(key).alias("key")))
    scored = materialize(df.sparkSession, scored, "scores")
    eligible = F.col("n_words") >= least_words
    n_drawn = scored.filter(eligible).count() * percent // 100
    none = F.lit(None).cast("long")
    if not n_drawn:
        return scored.drop("_key").withColumn("rank", none)
    last = _literal(kth_smallest(scored.filter(eligible), "_key", n_drawn), scored.schema["_key"].dataType)
    first = eligible & (F.col("_key") <= last)
    ranked = number_in_order(scored.filter(first), "_key")
    # several rows may share the last key, though only some of them are drawn
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return ranked.unionByName(scored.filter(~first).withColumn("rank", none)).drop("_key")


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight and score by likeness to the ``benchmark`` texts, and the rank of the tenth that is drawn."""
    documents = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    gains = bucket_gains(bucket_counts(documents, "text"), bucket_counts(read_corpus_table(spark, tables_dir, "benchmark"), "text"))
    drawn = draw_by_weight(weigh_texts(documents, "text", gains), "doc_id")
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
