"""How likely texts are by a language model, and by the frequency of their words alone."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.attention import CONTEXT, SCORED, AttentionLearner, AttentionModel, cut_windows, window_starts
from meteoflux.llm.batches import text_slices
from meteoflux.llm.tables import read_corpus_table, refuse_clashes, spread
from meteoflux.session import new_output_path

#: Texts and windows at most from which the attention layer starts, before it learns from all.
FIRST_TEXTS, FIRST_WINDOWS = 2_000, 16_384
#: Parts in which tasks send what they learnt.
_MERGED_PARTS = 64
#: Share of a word's probability that its frequency gives, whatever comes before it.
BY_FREQUENCY = 0.3
#: Words whose counts are sent to every task; those of all others are joined.
SENT_WORDS = 1 << 18
_LONGEST_SENT = 64
#: Words whose tokens a worker keeps, and counts that a task holds.
_KEPT_WORDS, _HELD_COUNTS = 1 << 18, 1 << 19
#: Text bytes scored at once: their words and tokens take many times that.
_SCORED_BYTES = 1 << 20
#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _words_of(texts: list[bytes | None]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Words of all texts in a row, between ASCII white space and with A-Z read as a-z, and how many each text has."""
    whole = pa.array([t or b"" for t in texts], pa.large_binary()).view(pa.large_string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(whole))
    words, ends = split.values.view(pa.large_binary()), split.offsets.to_numpy()
    real = pc.not_equal(pc.binary_length(words), 0)  # white space at either end of a text leaves an empty word there
    before = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    return words.filter(real), np.diff(before[ends])


def _as_list(words: pa.LargeBinaryArray) -> list[bytes]:
    """Words without nulls as Python objects, cut from one copy of their bytes."""
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words) + 1]
    if not len(words):
        return []
    data, ends = data[int(ends[0]) : int(ends[-1])].to_pybytes(), (ends - ends[0]).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


class SubwordReader:
    """Token ids of words by a byte-level vocabulary, given as the text of a rank file.  One more id marks the ends of texts."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        self.edge = max(merges.values()) + 1
        self._known = {b"": np.array([self.edge], dtype=np.int32).tobytes()}

    def tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has.  The empty word is a text's end."""
        if len(self._known) > _KEPT_WORDS:
            self._known = {b"": self._known[b""]}
        known = self._known
        for w in words:
            if w not in known:
                known[w] = np.array(self._encode(" " + w.decode("utf-8", "replace")), dtype=np.int32).tobytes()
        packed = [known[w] for w in words]
        return np.frombuffer(b"".join(packed), dtype=np.int32), np.fromiter(map(len, packed), np.int64, len(packed)) // 4


_readers: dict[int, SubwordReader] = {}


def _reader(ranks: bytes) -> SubwordReader:
    key = hash(ranks)
    if key not in _readers:
        _readers[key] = SubwordReader(ranks)
    return _readers[key]


@dataclass
class _Read:
    """Texts as rows of words and of tokens; each begins and ends with the empty word."""

    words: list[bytes]  # distinct
    order: np.ndarray  # the texts, as places in ``words``
    text_ends: np.ndarray  # in ``order``
    tokens: np.ndarray
    word_starts: np.ndarray  # in ``tokens``, for each of ``order``

    @property
    def text_starts(self) -> np.ndarray:
        return np.r_[0, self.text_ends[:-1]]

    def token_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        return self.word_starts[self.text_starts], np.r_[self.word_starts, len(self.tokens)][self.text_ends]


def read_texts(texts: list[bytes | None], reader: SubwordReader) -> _Read:
    found, n = _words_of(texts)
    coded = found.dictionary_encode()
    words = [b"", *_as_list(coded.dictionary)]
    ends = np.cumsum(n + 2)
    order = np.zeros(int(ends[-1]), dtype=np.int64)
    order[np.arange(len(found)) + np.repeat(2 * np.arange(len(n)) + 1, n)] = coded.indices.to_numpy() + 1
    ids, sizes = reader.tokens(words)
    size, first = sizes[order], (np.cumsum(sizes) - sizes)[order]
    starts = np.cumsum(size) - size
    return _Read(words, order, ends, ids[np.repeat(first - starts, size) + np.arange(int(size.sum()))], starts)


def count_words(df: DataFrame, text: str) -> DataFrame:
    """``word`` (bytes) and ``n`` over all texts; the empty word counts their ends.  Tasks add up their own texts first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        add = lambda held: pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])
        end = pa.array([b""], pa.large_binary())
        held: list[pa.Table] = []
        for batch in text_slices(batches, "text"):
            found = _words_of(batch.column("text").to_pylist())[0].value_counts()
            held += [pa.table({"word": found.field("values"), "n": found.field("counts")}), pa.table({"word": end, "n": [len(batch)]})]
            if sum(map(len, held)) > _HELD_COUNTS:
                held = [add(held)]
                if len(held[0]) > _HELD_COUNTS // 2:
                    yield from held.pop().cast(sent).to_batches()
        if held:
            yield from add(held).cast(sent).to_batches()
        held.clear()
        pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    sent = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    texts = spread(df.select(F.col(text).cast("binary").alias("text")))
    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _windows(texts: list[bytes | None], reader: SubwordReader, mix: np.random.Generator | None = None) -> Iterator[np.ndarray]:
    """All windows of texts, some thousand at a time; in any order with ``mix``."""
    read = read_texts(texts, reader)
    starts, ends = read.token_bounds()
    first, own = window_starts(starts, ends)
    if mix:
        order = mix.permutation(len(first))
        first, own = first[order], own[order]
    for i in range(0, len(first), 4096):
        rows = slice(i, i + 4096)
        yield cut_windows(read.tokens, first[rows], starts[own[rows]], ends[own[rows]], reader.edge + 1)[0]


def _first_model(texts: DataFrame, ranks: Broadcast, most: int, windows: int) -> AttentionModel:
    """A model of at most ``windows`` windows, drawn from anywhere in at most ``most`` texts."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for found in _windows(batch.column("text").to_pylist(), _reader(ranks.value)):
                yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in found.astype(np.int32)], pa.binary())], ["tokens"])

    # the checksums alone tell where to stop, so that no task gathers the first texts of all others
    mark = texts.select(F.xxhash64("text").alias("mark")).orderBy("mark").limit(most).agg(F.max("mark")).first()[0]
    chosen = texts.filter(F.xxhash64("text") <= F.lit(mark)).orderBy(F.xxhash64("text"), "text").limit(most).repartition(8)
    drawn = chosen.mapInArrow(cut, "tokens binary").orderBy(F.xxhash64("tokens"), "tokens").limit(windows).collect()
    size = CONTEXT + SCORED + 1
    return AttentionModel(_reader(ranks.value).edge + 1).fit(np.frombuffer(b"".join(r[0] for r in drawn), np.int32).reshape(-1, size).astype(np.int64))


def train_attention(df: DataFrame, text: str, ranks: Broadcast, texts: int = FIRST_TEXTS, windows: int = FIRST_WINDOWS) -> AttentionModel:
    """Learn from every window of all texts.

    A first model, of at most ``windows`` windows from at most ``texts`` texts,
    gives all tasks the same start.  Each goes on from it over all of its own
    texts, and their changes are merged token by token.
    """
    whole = df.select(F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    first = _first_model(whole, ranks, texts, windows)
    sent = df.sparkSession.sparkContext.broadcast(first)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, mix, task = AttentionLearner(sent.value), np.random.default_rng(1), TaskContext.get().partitionId()
        for batch in text_slices(batches, "text", _SCORED_BYTES):
            for found in _windows(batch.column("text").to_pylist(), _reader(ranks.value), mix):
                learner.learn(found)
        for part, rows, learnt in learner.changes(_MERGED_PARTS):
            yield pa.RecordBatch.from_pydict({"part": [part], "task": [task], "rows": [rows.tobytes()], "learnt": [learnt.tobytes()]})

    def add(changes: pa.Table) -> pa.Table:
        changes = changes.sort_by("task")  # sums of fractions depend on their order
        found = [np.frombuffer(r, np.int64) for r in changes.column("rows").to_pylist()]
        rows, place = np.unique(np.concatenate(found), return_inverse=True)
        total, at = 0, 0
        for r, learnt in zip(found, changes.column("learnt")):
            values = np.zeros((len(rows), len(learnt.as_buffer()) // 4 // len(r)))
            values[place[at : at + len(r)]] = np.frombuffer(learnt.as_buffer(), np.float32).reshape(len(r), -1)
            total, at = total + values, at + len(r)
        return pa.table({"rows": [rows.tobytes()], "learnt": [total.astype(np.float32).tobytes()]})

    learners = spread(whole).coalesce(df.sparkSession.sparkContext.defaultParallelism)
    changes = learners.mapInArrow(learn, "part long, task long, rows binary, learnt binary")
    merged = changes.groupBy("part").applyInArrow(add, "rows binary, learnt binary").collect()
    sent.unpersist()
    if not merged:
        return first
    rows = np.frombuffer(b"".join(r.rows for r in merged), np.int64)
    return first.merge(rows, np.frombuffer(b"".join(r.learnt for r in merged), np.float32).reshape(len(rows), -1))


def _sent_counts(counts: DataFrame, most: int) -> tuple[int, dict[bytes, int]]:
    """The counts of at most ``most`` words: all short ones that occur more often than a limit, which comes first."""
    short = counts.filter(F.octet_length("word") <= _LONGEST_SENT)
    # sixteen steps for each doubling of the count
    steps = short.groupBy(F.floor(16 * F.log2("n")).alias("step")).agg(F.count("*").alias("words"), F.max("n").alias("n")).orderBy(F.desc("step")).collect()
    held = limit = 0
    for s in steps:
        held += s.words
        if held > most:
            limit = s.n
            break
    return limit, {bytes(r.word): r.n for r in short.filter(F.col("n") > limit).collect()}


def score_texts(df: DataFrame, text: str, training: Column, ranks_file: str) -> DataFrame:
    """Replace ``text`` by ``n_tokens, n_known, train_tokens, base_score`` and ``score``, learning from rows where ``training`` holds.

    A text's tokens are its words and one end.  ``base_score`` takes each by its
    count alone, one added to every count; ``n_known`` are those that occur in
    the training texts.  ``score`` is the logarithm, to base 10, of the text's
    probability by the model: a word's subwords are predicted by attention to
    what stands before them, and mixed with the word's own frequency where that
    is high.  Null and empty texts consist of their end.  Other columns pass
    through.  ``ranks_file`` is read here, on the driver.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    refuse_clashes(df, names)
    spark = df.sparkSession
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    trained = df.filter(training)
    folder = new_output_path(spark, "language_model")
    count_words(trained, text).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_train, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    limit, often = _sent_counts(counts, SENT_WORDS)
    model = spark.sparkContext.broadcast((train_attention(trained, text, ranks), often))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, (attention, often) = _reader(ranks.value), model.value
        for batch in text_slices(batches, text, _SCORED_BYTES):
            texts = batch.column(text).to_pylist()
            once = dict(zip(dict.fromkeys(texts), range(len(texts))))  # copies are scored once
            read = read_texts(list(once), reader)
            count = np.fromiter((often.get(w, 0) for w in read.words), np.int64, len(read.words))[read.order]
            by_token = attention.log10_scores(read.tokens, *read.token_bounds())
            in_context = np.add.reduceat(by_token, read.word_starts) * np.log(10) + np.log(1 - BY_FREQUENCY)
            by_word = np.logaddexp(in_context, np.log(np.maximum(count, 1e-300) * BY_FREQUENCY / max(1, n_train))) / np.log(10)
            starts = read.text_starts
            count[starts] = by_word[starts] = 0  # where a text begins is given
            total = lambda values: np.add.reduceat(values, starts)
            rare = np.flatnonzero(count == 0)
            rare = rare[~np.isin(rare, starts)]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[np.searchsorted(rare, starts), len(rare)].astype(np.int32)),
                                             pa.array([read.words[i] for i in read.order[rare].tolist()], pa.binary()))
            added = [pa.array(read.text_ends - starts - 1), pa.array(total((count > 0).astype(np.int64))), pa.array(total(np.log10(count + 1))), pa.array(total(by_word)), lists]
            rest, copy = batch.drop_columns(text), pa.array([once[t] for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*rest.columns, *(a.take(copy) for a in added)], [*rest.schema.names, "n_tokens", "n_known", "base_score", "score", "_rare"])

    kept = [f for f in df.schema.fields if f.name != text]
    kinds = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType(), "_rare": T.ArrayType(T.BinaryType())}
    scored = spread(df.withColumn(text, F.col(text).cast("binary"))).mapInArrow(score, T.StructType([*kept, *(T.StructField(k, t) for k, t in kinds.items())]))
    scored.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    unsent = counts.filter((F.col("n") <= limit) | (F.octet_length("word") > _LONGEST_SENT))
    rare = scored.select("_row", F.explode("_rare").alias("word")).join(unsent, "word")
    rare = rare.groupBy(F.col("_row").alias("_of")).agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_base"))
    joined = scored.join(rare, F.col("_row") == F.col("_of"), "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return joined.select(
        *[f.name for f in kept], "n_tokens", (F.col("n_known") + zero("_known")).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base_score") + zero("_base") - F.col("n_tokens") * F.log10(F.lit(float(n_train + n_words + 1)))).alias("base_score"), "score")


def held_out(key: Column) -> Column:
    """Whether a document is kept for testing the model: a seventh, by the checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Log probability of every document, by a model that has not seen those held out."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    documents = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, "text", ~held_out(F.col("doc_id")), os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
