"""Removal of passages that occur more than once anywhere in a corpus, found by merging sorted suffixes.

Sorting every suffix of a corpus would move many times its size.  Any passage of
the wanted length, however, holds an anchor that its own text determines, so the
suffixes that begin at anchors suffice, and of these only the ones whose first
characters occur elsewhere.  Tasks sort them into runs and send each suffix
without what it has in common with the one before; the runs are merged without
comparing known common beginnings again.  In the merged order the suffixes that
share a given length stand together, and with the text before each anchor that
tells which passages repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflux.llm.batches import text_slices
from meteoflux.llm.shingles import mix
from meteoflux.llm.tables import read_corpus_table, refuse_clashes

#: Bytes of a passage that counts as repeated.
LENGTH = 200
#: Bytes of suffixes that a task sorts into one run.
RUN_BYTES = 24 << 20
#: Bytes of text looked at together, and of one text when it is longer; places in either must fit their bits.
_TOGETHER, _STRETCH = 1 << 21, 1 << 23
_PLACE_BITS = np.uint64(24)


def _gram(length: int) -> int:
    return max(8, length // 4 // 8 * 8)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For every run of passages of ``length`` bytes that have one anchor: its text, anchor, first and last start, and the anchor's hash.

    The anchor of a passage is the place in it where the following bytes have
    the least hash, the leftmost such place if there are several.
    """
    out: list[tuple[np.ndarray, ...]] = []
    group: list[int] = []
    held = 0
    for i, t in enumerate(texts):
        if len(t) < length:
            continue
        if group and held + len(t) > _TOGETHER:
            out.append(_anchors(texts, group, length))
            group, held = [], 0
        group.append(i)
        held += len(t)
    if group:
        out.append(_anchors(texts, group, length))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (*[np.empty(0, np.int64)] * 4, np.empty(0, np.uint64))


def _anchors(texts: list[bytes], group: list[int], length: int) -> tuple[np.ndarray, ...]:
    gram, step = _gram(length), _STRETCH
    if len(group) == 1 and len(texts[group[0]]) > step:  # one very long text, in stretches that share their borders
        text, parts = texts[group[0]], []
        for start in range(0, len(text) - length + 1, step):
            _, a, lo, hi, h = _anchors([text[start : start + step + length - 1]], [0], length)
            parts.append((np.full(len(a), group[0]), a + start, lo + start, hi + start, h))
        return tuple(np.concatenate(c) for c in zip(*parts))
    data = b"".join(texts[i] for i in group)
    sizes = np.array([len(texts[i]) for i in group])
    ends = np.cumsum(sizes)
    n = len(data) - gram + 1
    hashes = np.zeros(n, dtype=np.uint64)
    for j in range(0, gram, 8):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + np.ndarray((n,), "<u8", data, j, (1,))
        hashes ^= hashes >> np.uint64(32)
    hashes = mix(hashes)
    least = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(n, dtype=np.uint64)
    width, covered = length - gram + 1, 1
    while covered < width:
        shift = min(covered, width - covered)
        least = np.minimum(least[:-shift], least[shift:])
        covered += shift
    starts = np.arange(len(least))
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[text]
    starts, text = starts[inside], text[inside]
    anchor = (least[inside] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    last = np.r_[first[1:], True]
    begin = (ends - sizes)[text[first]]
    return np.array(group)[text[first]], anchor[first] - begin, starts[first] - begin, starts[last] - begin, hashes[anchor[first]]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common beginning of two suffixes that agree in ``known`` bytes."""
    n = min(len(a), len(b))
    while known < n:
        x, y = a[known : known + 32], b[known : known + 32]
        if x != y:
            m = min(len(x), len(y))
            off = int.from_bytes(x[:m]) ^ int.from_bytes(y[:m])
            return known + m - (off.bit_length() + 7) // 8
        known += 32
    return n


def front_coded(suffixes: list[bytes]) -> tuple[np.ndarray, bytes]:
    """Of sorted suffixes, what each has in common with the one before, and the rest of it."""
    shared, before = [], b""
    for s in suffixes:
        shared.append(common_prefix(before, s, 0))
        before = s
    return np.array(shared, dtype="<u2"), b"".join(s[k:] for s, k in zip(suffixes, shared))


def decoded_run(shared: list[int], sizes: list[int], rest: bytes) -> Iterator[tuple[bytes, int]]:
    before, at = b"", 0
    for k, n in zip(shared, sizes):
        before = before[:k] + rest[at : at + n - k]
        at += n - k
        yield before, k


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Run numbers in merged order, each with what its suffix has in common with the one put out before.

    A tournament of the runs' heads.  Each head keeps how much it has in common
    with the winner it last lost to; of two heads, the one with more in common
    with the last winner comes first, and only equals are compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[bytes | None] = [None] * size
    same = [0] * size
    for i, run in enumerate(runs):
        heads[i] = next(run, (None, 0))[0]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser keeps what it has in common with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if same[a] != same[b]:
            return (a, b) if same[a] > same[b] else (b, a)
        k = common_prefix(x, y, same[a])
        if x[k : k + 1] <= y[k : k + 1]:
            same[b] = k
            return a, b
        same[a] = k
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while heads[best] is not None:
        yield best, same[best]
        heads[best], same[best] = next(runs[best], (None, 0))
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


_RUN = pa.schema([(c, pa.binary()) for c in ("shared", "sizes", "rest", "lefts", "left_sizes", "texts", "places")])
_RUN_DDL = "part int, " + ", ".join(f"{f.name} binary" for f in _RUN)
#: Text number of a suffix that a task found in several texts, whose passages it has reported itself.
_SEVERAL = 0


def repeats(lcp: np.ndarray, sizes: np.ndarray, lefts: bytes, left_sizes: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of repeated passages around merged anchors: number of the suffix, least and greatest distance of the start before the anchor.

    Two passages that begin ``o`` bytes before their anchors are equal if their
    suffixes share ``length - o`` bytes and the ``o`` bytes before are equal.
    """
    n = len(lcp)
    data, ends = np.frombuffer(lefts, dtype=np.uint8), np.cumsum(left_sizes)
    before = np.zeros(n, dtype=np.uint64)
    near = np.maximum(lcp, np.r_[lcp[1:], 0])
    since, running = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=bool)
    for o in range(int(left_sizes.max(initial=0)) + 2):
        if o:
            has = np.flatnonzero(left_sizes >= o)
            before[has] = mix(before[has] + data[ends[has] - o].astype(np.uint64) + np.uint64(1))
        now = np.zeros(n, dtype=bool)
        rows = np.flatnonzero((length - sizes <= o) & (o <= left_sizes) & (near >= length - o))
        if len(rows):
            block = np.cumsum(lcp < length - o)[rows].astype(np.uint64)
            key = mix(before[rows] + mix(block))
            order = np.argsort(key)
            twin = key[order][1:] == key[order][:-1]
            now[rows[order]] = np.r_[twin, False] | np.r_[False, twin]
        ended = np.flatnonzero(running & ~now)
        yield ended, since[ended], np.full(len(ended), o - 1)
        since[now & ~running] = o
        running = now


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Spans of bytes (``id``, ``start``, ``end``) covered by passages that also begin elsewhere.

    ``docs`` has texts as bytes in ``_raw``, each numbered in ``_id``.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_raw"):
            text, _, _, _, hashes = anchors(batch.column("_raw").to_pylist(), length)
            ids = batch.column("_id").to_numpy()[text]
            order = np.lexsort((hashes, ids))
            ids, hashes = ids[order], hashes[order]
            first = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])][: len(ids)])
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(hashes[first].view(np.int64)),
                                              pa.array(np.diff(np.r_[first, len(ids)]).astype(np.int32))], ["id", "gram", "n"])

    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}
        held = 0

        def send() -> Iterator[pa.RecordBatch]:
            by_part: dict[int, list] = {}
            for (right, left), places in found.items():
                part = hash_part(right, parts, length)
                if len(places) > 1:  # every passage around these anchors repeats: one suffix stands for all
                    for i, a in places:
                        by_part.setdefault(part, []).append((b"", b"", i, a - len(left), a + len(right)))
                    places = [(_SEVERAL, 0)]
                by_part.setdefault(part, []).append((right, left, *places[0], -1))
            for part, rows in by_part.items():
                rows.sort(key=lambda r: (r[0], r[1]))
                shared, rest = front_coded([r[0] for r in rows])
                columns = [shared.tobytes(), np.array([len(r[0]) for r in rows], "<u2").tobytes(), rest, b"".join(r[1] for r in rows),
                           np.array([len(r[1]) for r in rows], "<u2").tobytes(), np.array([r[2] for r in rows], "<i8").tobytes(),
                           np.array([r[3:] for r in rows], "<i8").tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([c], pa.binary()) for c in columns]], ["part", *_RUN.names])

        for batch in text_slices(batches, "_raw"):
            texts, ids = batch.column("_raw").to_pylist(), batch.column("_id").to_pylist()
            text, anchor, lo, hi, hashes = anchors(texts, length)
            grams = batch.column("_grams")
            wanted = np.zeros(len(text), dtype=bool)
            cuts = np.searchsorted(text, np.arange(len(texts) + 1))
            for i in range(len(texts)):
                own = slice(cuts[i], cuts[i + 1])
                wanted[own] = np.isin(hashes[own].view(np.int64), grams[i].values.to_numpy())
            for i, a, x, y in zip(*(c[wanted].tolist() for c in (text, anchor, lo, hi))):
                t = texts[i]
                found.setdefault((t[a : y + length], t[x:a]), []).append((ids[i], a))
                held += y + length - x
            if held > RUN_BYTES:
                yield from send()
                found, held = {}, 0
        yield from send()

    def merge(group: pa.Table) -> pa.Table:
        runs, columns = [], []
        for row in zip(*(group.column(c).to_pylist() for c in _RUN.names)):
            shared, sizes, left_sizes = (np.frombuffer(row[i], "<u2") for i in (0, 1, 4))
            runs.append(decoded_run(shared.tolist(), sizes.tolist(), row[2]))
            columns.append((sizes, row[3], left_sizes, np.frombuffer(row[5], "<i8"), np.frombuffer(row[6], "<i8").reshape(-1, 2)))
        merged = np.array(list(merge_runs(runs)), dtype=np.int64).reshape(-1, 2)
        # the k-th time a run wins, its k-th suffix comes
        offsets = np.r_[0, np.cumsum([len(c[0]) for c in columns])]
        order = np.empty(len(merged), dtype=np.int64)
        by_run = np.argsort(merged[:, 0], kind="stable")
        order[by_run] = np.arange(offsets[-1])
        sizes, left_sizes, texts, places = (np.concatenate([c[i] for c in columns])[order] for i in (0, 2, 3, 4))
        sizes, left_sizes = sizes.astype(np.int64), left_sizes.astype(np.int64)
        flat = np.frombuffer(b"".join(c[1] for c in columns), np.uint8)
        ends = np.cumsum(np.concatenate([c[2] for c in columns]).astype(np.int64))[order]
        take = np.repeat(ends - np.cumsum(left_sizes), left_sizes) + np.arange(left_sizes.sum())
        told = places[:, 1] >= 0  # reported by the task that sorted them
        out = [(texts[told], places[told, 0], places[told, 1])]
        for which, low, high in repeats(merged[:, 1], sizes, flat[take].tobytes(), left_sizes, length):
            own = (texts[which] != _SEVERAL) & ~told[which]
            which, low, high = which[own], low[own], high[own]
            out.append((texts[which], places[which, 0] - high, places[which, 0] - low + length))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "start", "end"])

    held = docs.mapInArrow(look_up, "id long, gram long, n int")
    common = held.groupBy(F.col("gram").alias("_gram")).agg(F.sum("n").alias("_n")).filter("_n > 1").select("_gram")
    grams = held.join(common, F.col("gram") == F.col("_gram")).groupBy(F.col("id").alias("_of")).agg(F.collect_set("gram").alias("_grams"))
    runs = docs.join(grams, F.col("_id") == F.col("_of")).mapInArrow(sort_runs, _RUN_DDL)
    return runs.groupBy("part").applyInArrow(merge, "id long, start long, end long")


def hash_part(right: bytes, parts: int, length: int) -> int:
    """Where suffixes with these first bytes meet."""
    return int(mix(np.array([int.from_bytes(right[: _gram(length)][-8:]) ^ int.from_bytes(right[:8])], dtype=np.uint64))[0] % np.uint64(parts))


def _character_edge(data: bytes, at: int, step: int) -> int:
    """The nearest place from ``at`` on, in the direction of ``step``, where no UTF-8 character is cut."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at += step
    return at


def remove_repeats(df: DataFrame, text: str, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``df`` with ``kept`` (remaining bytes) in place of ``text``, and ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if any passage of ``length`` bytes around it also begins
    anywhere else, in the same text or another; all copies go.  Null texts are
    empty, and texts shorter than ``length`` have no such passage.  With
    ``whole_characters``, a character that a passage cuts in two goes with it.
    Columns with names of the new ones are refused.
    """
    refuse_clashes(df.drop(text), ["kept", "n_bytes", "n_removed", "n_spans", "_id", "_raw", "_of", "_spans"])
    if not 9 <= length <= 20_000:
        raise ValueError("length must be from 9 to 20000 bytes")
    raw = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    number = F.xxhash64(*[F.col(f.name) for f in df.schema if f.name != text and not isinstance(f.dataType, (T.MapType, T.VariantType))], raw)
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # dealt out once: both lookups and the removal read the same shuffled rows, so all of them take every column
    docs = df.withColumns({"_id": F.when(number == _SEVERAL, 1).otherwise(number), "_raw": raw}).drop(text).repartition(tasks, "_id")
    spans = repeated_spans(docs, length).groupBy(F.col("id").alias("_of")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    rest = [f for f in docs.schema if f.name not in ("_id", "_raw")]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_raw"):
            kept, removed, n_spans = [], [], []
            for data, found in zip(batch.column("_raw").to_pylist(), batch.column("_spans")):
                start, end = (found.values.field(i).to_numpy() if found.is_valid else np.empty(0, np.int64) for i in (0, 1))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]][: len(start)])
                start, end = start[first], end[np.r_[first[1:], len(end)] - 1] if len(first) else end
                edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(data)]
                if whole_characters:
                    edges = [_character_edge(data, at, 1 if i % 2 == 0 else -1) for i, at in enumerate(edges)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(data) - len(kept[-1]))
                n_spans.append(len(start))
            sizes = [k + r for k, r in zip(map(len, kept), removed)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in rest], pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in (sizes, removed, n_spans)]],
                [*[f.name for f in rest], "kept", "n_bytes", "n_removed", "n_spans"])

    new = [T.StructField("kept", T.BinaryType()), *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]]
    return docs.join(spans, F.col("_id") == F.col("_of"), "left").mapInArrow(cut, T.StructType([*rest, *new]))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur twice or more."""
    cut = remove_repeats(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
