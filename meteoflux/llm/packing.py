"""Packing of tokenized documents into training sequences under several limits at once."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.batches import text_slices, texts_of
from meteoflux.llm.tables import read_corpus_table, require_whole_number, spread

#: The split pattern of the byte-level vocabulary, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Ends every document.
END_ID = 0
_PIECES = 400_000
#: Examples a task weighs against each other; those that fill no sequence well wait for the next ones.
POOL = 4096
#: A sequence filled less than this in every respect is taken apart again while more examples come.
WELL_FILLED = 0.98


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=np.float64)


def pack_vectors(sizes: np.ndarray, limits: Limits) -> list[list[int]]:
    """Rows of ``sizes`` (tokens, segments, loss tokens) as sequences, each a list of row numbers.

    A sequence takes, again and again, the row that fits and whose needs point
    most where room is left: the largest dot product of need and room.
    """
    cap = limits.vector()
    need = sizes / cap
    if (need > 1 + 1e-12).any():
        raise ValueError("an example alone exceeds the limits of a sequence")
    order = np.lexsort((np.arange(len(need)), -need.sum(axis=1)))
    need, left = need[order], np.ones(len(order), dtype=bool)
    out = []
    while left.any():
        rows = np.flatnonzero(left)
        pool, room, taken = need[rows], np.ones(len(cap)), []
        free = np.ones(len(rows), dtype=bool)
        while True:
            fits = free & (pool <= room + 1e-12).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, pool @ room, -1.0)))
            free[best] = False
            room = room - pool[best]
            taken.append(int(rows[best]))
        left[taken] = False
        out.append([int(order[i]) for i in taken])
    return out


class _Encoder:
    """Byte-level tokens of whole texts, remembering the pieces between blanks."""

    # a piece keeps its tokens next to any other unless a blank lies between two white-space characters
    BLANK_RUN = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if "<|endoftext|>" in text or self.BLANK_RUN.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        known, out = self.known, [self._whole(first)]
        if len(known) > _PIECES:
            known.clear()
        for piece in rest:
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = np.array(self.encoding.encode_ordinary(" " + piece), dtype="<u4").tobytes()
            out.append(ids)
        return b"".join(out)


_encoders: dict[int, _Encoder] = {}


def _encoder(ranks: bytes) -> _Encoder:
    key = hash(ranks)
    if key not in _encoders:
        _encoders[key] = _Encoder(ranks)
    return _encoders[key]


_PIECE = pa.schema([
    ("key", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def pack_texts(df: DataFrame, key: str, text: str, rank_file: str, limits: Limits = Limits()) -> DataFrame:
    """Cut every text's tokens (with an end id) into pieces and place each in a sequence.

    Returns ``key``, ``start`` (tokens of the text before the piece), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` there.  Pieces that fill a sequence stand alone; the rests of all
    texts of a task are packed together, so nothing is shuffled and a lost task
    is simply run again.  Null texts are empty: one piece with the end id.  Keys
    are whole numbers.
    """
    require_whole_number(df, key)
    with open(rank_file, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())
    full = min(limits.tokens, limits.loss_tokens)
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = _encoder(ranks.value), TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def place(last: bool) -> list[tuple]:
            nonlocal waiting, sequence
            sizes = np.array([[p[2], 1, p[2]] for p in waiting], dtype=np.float64).reshape(-1, 3)
            out, back = [], []
            for rows in pack_vectors(sizes, limits):
                if not last and (sizes[rows].sum(axis=0) / limits.vector()).max() < WELL_FILLED:
                    back += [waiting[i] for i in rows]
                    continue
                offset = 0
                for i in rows:
                    out.append((*waiting[i], sequence, offset))
                    offset += waiting[i][2]
                sequence += 1
            waiting = back
            return out

        def rows_of(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*pieces), _PIECE)], schema=_PIECE)

        for batch in text_slices(batches, "text"):
            done = []
            for k, t in zip(batch.column("key").to_pylist(), texts_of(batch, "text")):
                ids = encoder.encode(t) + end
                total = len(ids) // 4
                for start in range(0, total, full):
                    piece = ids[4 * start : 4 * (start + full)]
                    if len(piece) == 4 * full:
                        done.append((k, start, full, piece, total, sequence, 0))
                        sequence += 1
                    else:
                        waiting.append((k, start, len(piece) // 4, piece, total))
            if len(waiting) >= POOL:
                done += place(last=False)
                if len(waiting) >= POOL // 2:  # hardly any sequence was filled: wait no longer
                    done += place(last=True)
            if done:
                yield rows_of(done)
        if waiting:
            yield rows_of(place(last=True))

    rows = spread(df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")))
    packed = rows.mapInArrow(pack, "key long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("key", key)


def pack_document_rows(docs: DataFrame, tokenizers_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    packed = pack_texts(docs, "doc_id", "text", os.path.join(folder, "byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_document_rows(read_corpus_table(spark, tables_dir, "documents"))
