"""Document fingerprints that tell which paragraphs two versions differ in: invertible Bloom lookup sketches."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.batches import text_slices, texts_of
from meteoflux.llm.neighbours import AHEAD, OWN, in_order
from meteoflux.llm.tables import read_corpus_table, require_whole_number

#: Cells of a stored fingerprint; it names about two thirds as many differing paragraphs by itself.
CELLS = 24
#: Cells that each paragraph is added to, one in each third of the sketch.
_COPIES = 3
#: A paragraph ends with a line or a sentence, or after about this many words that end neither.
_PARAGRAPH = re.compile(r"[^\n.!?]+[.!?]*|[.!?]+")
_LONGEST = 120


def paragraph_digests(text: str) -> np.ndarray:
    """Distinct 64-bit digests of a text's paragraphs, in ascending order.

    Paragraphs are sentences and lines, without white space around them.  One
    that is longer than 120 characters is cut after words chosen by their own
    text, so that a change elsewhere in it leaves the other parts alone.
    """
    parts = []
    for part in _PARAGRAPH.findall(text):
        if len(part) <= _LONGEST:
            parts.append(part.strip())
            continue
        held = []
        for word in part.split():
            held.append(word)
            if xxhash.xxh32_intdigest(word.encode()) % 8 == 0 or len(held) == 32:
                parts.append(" ".join(held))
                held = []
        parts.append(" ".join(held))
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.array([digest(p.encode("utf-8", "surrogatepass")) for p in parts if p], dtype=np.uint64))


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Sketches:
    """One sketch of ``cells`` cells for each of ``n`` texts: counts, and XORs of digests and of their checks."""

    def __init__(self, digests: list[np.ndarray], cells: int):
        self.n, self.cells = len(digests), cells
        self.count = np.zeros(self.n * cells, dtype=np.int32)
        self.key = np.zeros(self.n * cells, dtype=np.uint64)
        self.check = np.zeros(self.n * cells, dtype=np.uint64)
        owner = np.repeat(np.arange(self.n), [len(d) for d in digests])
        self._add(owner, np.concatenate([*digests, np.empty(0, np.uint64)]), np.ones(len(owner), np.int32))

    def _places(self, owner: np.ndarray, digest: np.ndarray, copy: int) -> np.ndarray:
        third = self.cells // _COPIES
        return owner * self.cells + copy * third + (_mix(digest, copy + 1) % np.uint64(third)).astype(np.int64)

    def _add(self, owner: np.ndarray, digest: np.ndarray, sign: np.ndarray) -> None:
        check = _mix(digest, 99)
        for copy in range(_COPIES):
            at = self._places(owner, digest, copy)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.key, at, digest)
            np.bitwise_xor.at(self.check, at, check)

    def minus(self, other: Sketches) -> Sketches:
        out = object.__new__(Sketches)
        out.n, out.cells = self.n, self.cells
        out.count, out.key, out.check = self.count - other.count, self.key ^ other.key, self.check ^ other.check
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digests recovered from differences: their text's number, the digest; and which texts were recovered whole.

        A cell that holds one digest gives it away; taking that digest out of
        its other cells lays further ones bare.
        """
        owners, found = [], []
        while True:
            one = np.flatnonzero((np.abs(self.count) == 1) & (self.check == _mix(self.key, 99)))
            if not len(one) or len(owners) > 4 * self.cells:
                break
            owner, digest, sign = one // self.cells, self.key[one], self.count[one]
            _, first = np.unique(np.stack([owner.astype(np.uint64), digest]), axis=1, return_index=True)
            owner, digest, sign = owner[first], digest[first], sign[first]
            self._add(owner, digest, -sign)
            owners.append(owner)
            found.append(digest)
        clear = ((self.count == 0) & (self.key == 0)).reshape(self.n, self.cells).all(axis=1)
        join = lambda parts, kind: np.concatenate([*parts, np.empty(0, kind)])
        return join(owners, np.int64), join(found, np.uint64), clear

    def texts(self) -> list[str]:
        """Each sketch as text, equal for equal texts."""
        cells = np.empty((self.n, self.cells), dtype=[("c", "<u2"), ("k", "<u8"), ("x", "<u2")])
        cells["c"] = self.count.reshape(self.n, self.cells)
        cells["k"] = self.key.reshape(self.n, self.cells)
        cells["x"] = self.check.reshape(self.n, self.cells) & np.uint64(0xFFFF)
        return [base64.b64encode(row.tobytes()).decode() for row in cells]


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Shared over all paragraphs of each pair of texts, from the digests that their sketches' difference gives back.

    Pairs whose difference does not come out whole are sketched anew, twice as
    large, until it does.  Two texts without paragraphs are alike.
    """
    differing = np.zeros(len(a))
    open_, cells = np.arange(len(a)), CELLS
    while len(open_):
        left, right = [a[i] for i in open_], [b[i] for i in open_]
        owner, _, clear = Sketches(left, cells).minus(Sketches(right, cells)).peel()
        differing[open_] = np.bincount(owner, minlength=len(open_))
        open_, cells = open_[~clear], cells * 2
    total = np.array([len(x) + len(y) for x, y in zip(a, b)], dtype=float)
    return np.where(total > 0, (total - differing) / np.maximum(total + differing, 1), 1.0)


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compare_versions(df: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprints of every text and of its edited version, by descending ``key``; the last is followed by the first.

    ``near_edited`` compares a text with its edited version, ``near_next`` with
    the text that follows.  Null texts count as empty.  Keys are whole numbers.
    """
    require_whole_number(df, key)
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []  # rows still waiting for the one that follows them

        def done(rows: list[tuple]) -> pa.RecordBatch:
            """All but the last row, which is only there to follow."""
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[2] == OWN and a[1] == b[1]]
            own = [a[3] for a, _ in pairs]
            edited = [edited_text(a[3], b[3]) for a, b in pairs]
            digests, changed = [a[4] for a, _ in pairs], [paragraph_digests(t) for t in edited]
            return pa.RecordBatch.from_pydict({
                "key": pa.array([a[0] for a, _ in pairs], pa.int64()),
                "n_chars": pa.array(map(len, own), pa.int64()),
                "edited": pa.array(edited, pa.string()),
                "fingerprint": pa.array(Sketches(digests, CELLS).texts(), pa.string()),
                "edited_fingerprint": pa.array(Sketches(changed, CELLS).texts(), pa.string()),
                "near_edited": pa.array(likeness(digests, changed)),
                "near_next": pa.array(likeness(digests, [b[4] for _, b in pairs]))})

        for batch in text_slices(batches, "text"):
            texts = texts_of(batch, "text")
            pending += zip(*(batch.column(c).to_pylist() for c in ("key", "_range", "_edge")), texts, map(paragraph_digests, texts))
            yield done(pending)
            pending = pending[-1:]

    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    dealt = in_order(rows, [-F.col("key")], ring=True).filter(F.col("_edge").isin(OWN, AHEAD))
    return dealt.mapInArrow(compare, "key long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                            "near_edited double, near_next double").withColumnRenamed("key", key)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited version, and how alike they are."""
    compared = compare_versions(read_corpus_table(spark, tables_dir, "documents"), "doc_id", "text")
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                           "fingerprint", "edited_fingerprint", "near_edited", "near_next")
