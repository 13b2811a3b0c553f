"""Document quality by a small convolutional network over bytes, trained and applied with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.batches import text_slices
from meteoflux.llm.tables import read_corpus_table, spread

#: A text is read in chunks of this many bytes, each beginning before the last one ends.
CHUNK, STEP = 512, 448
#: Bytes a filter sees, and how far it moves.
WIDTH, STRIDE = 8, 4
FILTERS, HIDDEN = 24, 16
#: Labelled documents the network learns from; this bounds what the driver holds, with CHUNKS_SEEN chunks of each.
TRAINING_ROWS = 3000
CHUNKS_SEEN = 6
EPOCHS = 14
#: Score from which a document counts as good.
GOOD = 0.7


def _byte_features() -> np.ndarray:
    """Per byte value: its bits, and whether it is an upper or lower case letter, a digit, a blank, a mark, or not ASCII.  Zero is padding."""
    b = np.arange(256)
    bits = (b[:, None] >> np.arange(7) & 1) - 0.5
    upper, lower, digit = (b >= 65) & (b <= 90), (b >= 97) & (b <= 122), (b >= 48) & (b <= 57)
    blank, high = (b == 32) | (b == 10), b >= 128
    kinds = np.stack([upper, lower, digit, blank, ~(upper | lower | digit | blank | high), high], axis=1)
    out = np.hstack([bits, kinds]).astype(np.float32)
    out[0] = 0
    return out


FEATURES = _byte_features()


def chunks_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts, and the text each belongs to.  The last chunk of a text ends with it."""
    rows, owner = [], []
    for i, t in enumerate(texts):
        data = np.frombuffer(t, dtype=np.uint8)
        if len(data) < CHUNK:
            data = np.pad(data, (0, CHUNK - len(data)))
        starts = np.minimum(np.arange(0, len(data) - CHUNK + STEP, STEP), len(data) - CHUNK)
        rows.append(np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts])
        owner.append(np.full(len(starts), i))
    return np.concatenate(rows), np.concatenate(owner)


class QualityNetwork:
    """Filters over bytes, pooled by mean and maximum in each chunk, then a hidden layer, pooled by maximum over a text's chunks."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        init = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = [init(WIDTH * FEATURES.shape[1], FILTERS), np.zeros(FILTERS, np.float32),
                        init(2 * FILTERS, HIDDEN), np.zeros(HIDDEN, np.float32), init(HIDDEN, 1), np.zeros(1, np.float32)]

    def _pooled(self, chunks: np.ndarray, keep: bool = False) -> tuple:
        filters, bias = self.weights[:2]
        seen = FEATURES[chunks].reshape(len(chunks), -1)
        width = FEATURES.shape[1]
        windows = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * width, axis=1)[:, :: STRIDE * width]
        windows = np.ascontiguousarray(windows)
        active = np.maximum(windows.reshape(-1, WIDTH * width) @ filters + bias, 0).reshape(len(chunks), -1, FILTERS)
        pooled = np.hstack([active.mean(axis=1), active.max(axis=1)])
        return (pooled, active, windows) if keep else (pooled, None, None)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        _, _, dense, dense_bias, last, last_bias = self.weights
        chunks, owner = chunks_of(texts)
        hidden = np.concatenate([np.maximum(self._pooled(chunks[i : i + 256])[0] @ dense + dense_bias, 0) for i in range(0, len(chunks), 256)])
        best = np.maximum.reduceat(hidden, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]))
        return 1 / (1 + np.exp(-(best @ last + last_bias)[:, 0].astype(np.float64)))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 11) -> QualityNetwork:
        """Adam on the log loss, both classes weighing the same."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.02, 0.98)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        first, second, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            rate = 0.004 * (1 - epoch / epochs) + 0.0003
            for at in range(0, len(order), 32):
                rows = order[at : at + 32]
                chunks, owner = chunks_of([texts[i] for i in rows])
                some = np.sort(rng.permutation(len(chunks)))
                kept = [some[owner[some] == k] for k in range(len(rows))]
                pick = np.concatenate([np.sort(rng.permutation(k)[:CHUNKS_SEEN]) for k in kept])
                grads = self._gradients(chunks[pick], owner[pick], labels[rows], weight[rows])
                step += 1
                for w, g, m, v in zip(self.weights, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        _, _, dense, dense_bias, last, last_bias = self.weights
        pooled, active, windows = self._pooled(chunks, keep=True)
        hidden = np.maximum(pooled @ dense + dense_bias, 0)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        best = np.maximum.reduceat(hidden, starts)
        off = ((1 / (1 + np.exp(-(best @ last + last_bias)[:, 0])) - labels) * weight / len(labels)).astype(np.float32)
        to_best = off[:, None] * last[:, 0]
        which = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(owner)]))
        to_hidden = np.where((hidden == best[which]) & (hidden > 0), to_best[which], 0)
        to_pooled = to_hidden @ dense.T
        n = active.shape[1]
        to_active = np.repeat(to_pooled[:, None, :FILTERS] / n, n, axis=1)
        top = active.argmax(axis=1)
        np.put_along_axis(to_active, top[:, None], np.take_along_axis(to_active, top[:, None], 1) + to_pooled[:, None, FILTERS:], 1)
        to_active = np.where(active > 0, to_active, 0).reshape(-1, FILTERS)
        return [windows.reshape(len(to_active), -1).T @ to_active, to_active.sum(0), pooled.T @ to_hidden, to_hidden.sum(0),
                best.T @ off[:, None], off.sum(keepdims=True)]


def held_out(key: Column) -> Column:
    """Whether a document is kept for testing the network: a quarter, by the checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_quality_network(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityNetwork:
    """Learn ``labels.quality`` from at most ``rows`` labelled documents, none of them held out.

    Without labels of both kinds the network stays as it began, and scores say nothing.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    # of a text too long for the driver, chunks spread evenly over all of it
    whole, n = F.coalesce(F.col("text"), F.lit("")).cast("binary"), F.octet_length("text")
    spots = [F.substring(whole, (F.floor((n - CHUNK) * i / 15) + 1).cast("int"), F.lit(CHUNK)) for i in range(16)]
    seen = F.when(n > 16 * CHUNK, F.concat(*spots)).otherwise(whole)
    found = documents.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", seen.alias("text")).toPandas()
    found = found.sort_values(["doc_id", "quality", "text"])
    network, labels_ = QualityNetwork(), found["quality"].to_numpy(dtype=np.float32)
    return network.fit([bytes(t) for t in found["text"]], labels_) if len(set(labels_)) == 2 else network


def score_texts(df: DataFrame, text: str, network: QualityNetwork) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row; the whole text is read.  Null texts count as empty."""
    sent = df.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value.scores(texts))], [*batch.schema.names, "score"])

    if "score" in df.columns:
        raise ValueError("the table already has a column named score")
    return spread(df).mapInArrow(score, T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())]))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was kept from training."""
    documents = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    network = train_quality_network(documents, read_corpus_table(spark, tables_dir, "labels"))
    return score_texts(documents, "text", network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
