"""Exact similarity join of word-shingle sets, and the classes of near copies it gives.

Two sets are linked if they share three quarters of their union.  Such a set
misses at most a quarter of the other, which does most of the work here: a set
with more shingles of its own than that has no partner, and the others need to
be looked up by a quarter of their shingles only, the rarest ones, at which
they meet few strangers.  Sets found together are
compared with one of them first; how the rest relate to that one then gives
their similarity to each other from the few shingles in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.batches import text_slices, texts_of
from meteoflux.llm.components import connected_components
from meteoflux.llm.shingles import mix, shingle_sets
from meteoflux.llm.tables import read_corpus_table, spread
from meteoflux.session import materialize

#: Shingles that a task sorts at once before it sends them on.
CHUNK = 1_500_000
#: Sets with several documents whose copies are told to every task; copies of any others are sent like different sets.
COPIED = 1 << 21
#: Sets compared in one task; larger groups are cut into blocks, and every two blocks meet.
BLOCK = 512
#: Place in a chunk that stands for the several sets of it that share a shingle; chunks have fewer sets.
_SEVERAL = 65535
#: Shingles are told apart by this many bits between documents.
_BITS = 48
_SHORT = np.uint64(64 - _BITS)


def set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit key for a whole set; equal sets, and in practice only they, have equal keys."""
    total = np.add.reduce(mix(shingles)) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _pack(hashes: np.ndarray) -> bytes:
    """Ascending 48-bit values as three planes of 16 bits: the upper ones hardly change and compress well."""
    return b"".join((hashes >> np.uint64(s)).astype("<u2").tobytes() for s in (32, 16, 0))


def _unpack(data: bytes) -> np.ndarray:
    high, mid, low = np.frombuffer(data, dtype="<u2").reshape(3, -1).astype(np.uint64)
    return high << np.uint64(32) | mid << np.uint64(16) | low


_SENT = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("chunk", pa.int64()), ("first", pa.binary()), ("second", pa.binary())])
_SENT_DDL = "part int, kind int, chunk long, first binary, second binary"
#: Kinds of rows: shingles that a chunk asks about, those that its own sets share, its set keys and sizes, and those that other chunks hold too.
_ASKED, _SHARED, _NAMES, _TOLD = 0, 1, 2, 3


def _batch(rows: Iterable[tuple]) -> pa.RecordBatch:
    rows = list(rows)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_SENT)], schema=_SENT)


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in ``table`` and their sets, numbered by row and place in the chunk."""
    packed, owners = (table.column(c).to_pylist() for c in ("first", "second"))
    sets = [np.frombuffer(o, "<u2").astype(np.int64) + (i << 16) for i, o in enumerate(owners)]
    return np.concatenate([_unpack(h) for h in packed]), np.concatenate(sets)


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for c in columns:
        changed[1:] |= c[1:] != c[:-1]
    return changed


def _read_told(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes that other chunks hold too, with their places in the chunk and how common they are."""
    packed, owners = (table.column(c).to_pylist() for c in ("first", "second"))
    hashes = [np.empty(0, np.uint64), *map(_unpack, packed)]
    ends = [len(o) // 3 * 2 for o in owners]
    places = b"".join(o[:e] for o, e in zip(owners, ends))
    return np.concatenate(hashes), np.frombuffer(places, "<u2").astype(np.int64), np.frombuffer(b"".join(o[e:] for o, e in zip(owners, ends)), np.uint8)


def _held_twice(hashes: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes in order with their sets, and whether another set holds the hash too."""
    order = np.lexsort((sets, hashes))
    hashes, sets = hashes[order], sets[order]
    first = _first_of_runs(hashes)
    return hashes, sets, ~first | ~np.r_[first[1:], True][: len(first)]


def copied_sets(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys of sets that several ``documents`` (``doc, set``) have, ascending, and the hash of the one that stands for all."""
    copied = documents.filter("set is not null").groupBy("set").agg(F.min(F.xxhash64("doc")).alias("first"), F.count("*").alias("_n")).filter("_n > 1")
    copied = materialize(documents.sparkSession, copied.select("set", "first"), "copied_sets")
    parts = -(-copied.count() // COPIED)
    found = copied.filter(F.pmod("set", F.lit(max(1, parts))) == 0).toArrow()
    keys, first = (found.column(c).to_numpy() for c in ("set", "first"))
    order = np.argsort(keys)
    return keys[order], first[order]


def shared_sets(df: DataFrame, text: str, key: str | None = None, copied: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """Sets that may have a partner: ``key``, ``n`` (size), ``shared`` (packed: their shingles that
    other sets hold too) and ``first``, the rarest of them, by which every partner is found.

    Each task settles by itself which shingles several of its sets share, and
    asks about every other one, so that a shingle found everywhere costs a row
    per task and not one per document.  Sets with too many shingles of their own
    are dropped: they cannot have a partner.  Of the ``copied`` sets (see ``copied_sets``), one
    document, told by its ``key``, sends its own for all.  Copies that are not
    listed there count as sharing, so such a set may come more than once.
    """
    known_copies = df.sparkSession.sparkContext.broadcast(copied or (np.empty(0, np.int64), np.empty(0, np.int64)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 2 * tasks

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        n = sent = 0
        copies, first = known_copies.value

        def send() -> pa.RecordBatch:
            nonlocal sent
            # in order of their keys, so that a task run again numbers the same sets alike
            keys = np.array(sorted(held), dtype=np.int64)
            own = [held[k] for k in keys.tolist()]
            size = np.array([len(s) for s in own], dtype=np.int32)
            # other tasks and chunks may hold the same sets, so the place counts too
            chunk = set_key(np.r_[keys.view(np.uint64), np.uint64(TaskContext.get().partitionId() << 32 | sent)])
            sent += 1
            hashes, sets, twice = _held_twice(np.concatenate(own) >> _SHORT, np.repeat(np.arange(len(keys)), size))
            rows = [(chunk % tasks, _NAMES, chunk, keys.tobytes(), size.tobytes()),
                    (chunk % tasks, _SHARED, chunk, _pack(hashes[twice]), sets[twice].astype("<u2").tobytes())]
            asked = ~twice | _first_of_runs(hashes)
            hashes, sets = hashes[asked], np.where(twice, _SEVERAL, sets)[asked].astype("<u2")
            width = (1 << _BITS) // parts + 1
            cuts = np.searchsorted(hashes, np.arange(parts + 1, dtype=np.uint64) * np.uint64(width))
            rows += [(i, _ASKED, chunk, _pack(hashes[a:b]), sets[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            return _batch(rows)

        for batch in text_slices(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"))
            keys = np.array([set_key(s) for s in sets], dtype=np.int64)
            at = np.searchsorted(copies, keys)
            left_out = (np.r_[copies, 0][at] == keys) & (at < len(copies)) & (np.r_[first, 0][at] != batch.column("doc").to_numpy())
            for s, key, skip in zip(sets, keys.tolist(), left_out.tolist()):
                if len(s) and not skip and key not in held:
                    held[key] = s
                    n += len(s)
                    if n >= CHUNK or len(held) == _SEVERAL:
                        yield send()
                        held, n = {}, 0
        if held:
            yield send()

    def answer(group: pa.Table) -> pa.Table:
        asked = pc.equal(group.column("kind"), _ASKED)
        known, asked = group.filter(pc.invert(asked)), group.filter(asked)
        if not len(asked):
            return known
        hashes, sets, twice = _held_twice(*_read(asked))
        starts = np.flatnonzero(_first_of_runs(hashes))
        chunks = np.diff(np.r_[starts, len(hashes)])
        common = np.repeat(np.log2(chunks).astype(np.uint8), chunks)  # the same for all who ask about a shingle
        order = np.flatnonzero(twice)
        order = order[np.argsort(sets[order] >> 16, kind="stable")]
        hashes, sets, common = hashes[order], sets[order], common[order]
        cuts = np.searchsorted(sets >> 16, np.arange(len(asked) + 1))
        hits = [(c % tasks, _TOLD, c, _pack(hashes[a:b]), (sets[a:b] & 65535).astype("<u2").tobytes() + common[a:b].tobytes())
                for c, a, b in zip(asked.column("chunk").to_pylist(), cuts, cuts[1:]) if a < b]
        return pa.concat_tables([known, pa.Table.from_batches([_batch(hits)])])

    def gather(group: pa.Table) -> pa.Table:
        out = []
        for chunk in pc.unique(group.column("chunk")):
            rows = group.filter(pc.equal(group.column("chunk"), chunk))
            names = rows.filter(pc.equal(rows.column("kind"), _NAMES))
            hashes, sets = _read(rows.filter(pc.equal(rows.column("kind"), _SHARED)))
            sets &= 65535
            told, places, widely = _read_told(rows.filter(pc.equal(rows.column("kind"), _TOLD)))
            several = places == _SEVERAL
            order = np.argsort(told[several])
            elsewhere, known = told[several][order], np.r_[widely[several][order], np.uint8(0)]
            at = np.searchsorted(elsewhere, hashes)
            found = np.r_[elsewhere, np.uint64(0)][at] == hashes
            common = np.r_[np.where(found, known[at], np.uint8(0)), widely[~several]]
            hashes, sets = np.r_[hashes, told[~several]], np.r_[sets, places[~several]]
            order = np.lexsort((hashes, sets))
            hashes, sets, common = hashes[order], sets[order], common[order]
            key, size = (np.frombuffer(names.column(c)[0].as_py(), kind) for c, kind in (("first", np.int64), ("second", np.int32)))
            held = np.bincount(sets, minlength=len(key))
            may = (size - held <= size // 4) & (held > 0)
            ends = np.cumsum(held)
            for i in np.flatnonzero(may).tolist():
                mine = slice(ends[i] - held[i], ends[i])
                own = hashes[mine]
                # a partner lacks a quarter of the set at most, its own shingles among them
                first = own[np.argsort(common[mine], kind="stable")[: int(size[i] // 4 - (size[i] - held[i]) + 1)]]
                out.append((int(key[i]), int(size[i]), first.astype(np.int64), _pack(own)))
        kinds = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
        return pa.table([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], ["key", "n", "first", "shared"])

    doc = F.xxhash64(key) if key else F.lit(0).cast("long")
    asked = spread(df.select(doc.alias("doc"), F.col(text).alias("text"))).mapInArrow(ask, _SENT_DDL)
    answered = asked.groupBy("part").applyInArrow(answer, _SENT_DDL)
    return answered.groupBy("part").applyInArrow(gather, "key long, n int, first array<long>, shared binary")


def similar(common: np.ndarray, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with so many common shingles are linked."""
    return 100 * common >= 75 * (a + b - common)


def links_within(keys: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets of a group which are connected by links.

    All sets are compared with the first.  A shingle of the first set is then
    listed with the sets that lack it, any other with those that hold it, so
    that the similarity of two sets follows from their similarity to the first
    and from short lists.  Sets already connected with all others are skipped.
    """
    n = len(keys)
    root = np.zeros(n, dtype=np.int64)
    root[:] = np.arange(n)
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    pivot = np.isin(hashes, sets[0])
    with_pivot = np.bincount(owner[pivot], minlength=n)
    links = []

    def connect(i: int, others: np.ndarray) -> None:
        for r in np.unique(root[others]):
            if r != root[i]:
                j = others[root[others] == r][0]
                links.append((int(keys[i]), int(keys[j])))
                root[root == r] = root[i]

    connect(0, np.flatnonzero(similar(with_pivot, sizes, sizes[0])))
    if (root == root[0]).all():
        return links
    # lists: of the first set's shingles, who lacks them; of the others, who holds them
    place = np.searchsorted(sets[0], hashes[pivot])
    lacking = np.ones((len(sets[0]), n), dtype=bool) if len(sets[0]) * n <= 1 << 26 else None
    order = np.argsort(hashes[~pivot], kind="stable")
    rest, rest_owner = hashes[~pivot][order], owner[~pivot][order]
    if lacking is not None:
        lacking[place, owner[pivot]] = False
        row, lacks = np.nonzero(lacking)
        row_start = np.searchsorted(row, np.arange(len(sets[0]) + 1))
    for i in range(1, n):
        if (root == root[i]).all():
            break
        near = np.isin(sets[i], sets[0])
        other = sets[i][~near]
        spans = [np.searchsorted(rest, other, "left"), np.searchsorted(rest, other, "right")]
        common = _count(rest_owner, *spans, n)
        if lacking is not None:
            at = np.searchsorted(sets[0], sets[i][near])
            common = common + near.sum() - _count(lacks, row_start[at], row_start[at + 1], n)
        else:
            inside = np.isin(hashes, sets[i][near])
            common = common + np.bincount(owner[inside], minlength=n)
        connect(i, np.flatnonzero(similar(common, sizes, sizes[i])))
    return links


def _count(owners: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """How often each of ``n`` sets stands in the given stretches of a list."""
    lengths = end - start
    rows = np.repeat(start - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
    return np.bincount(owners[rows], minlength=n)


def set_links(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``: set keys) that connect all sets connected by similarity; not every link is listed.

    Of two linked sets, each holds a common shingle among its rarest quarter of
    shingles, less those that it alone has.  Sets that meet at such a shingle
    form a group around the one with the smallest key; groups over one block
    are dealt out in pairs of blocks.
    """
    looked_up = sets.select("key", F.explode("first").alias("shingle"))
    hubs = looked_up.groupBy("shingle").agg(F.min("key").alias("hub"), F.max("key").alias("_other")).filter("hub != _other")
    members = looked_up.join(hubs.select("shingle", "hub"), "shingle").select("hub", "key").distinct()
    members = materialize(sets.sparkSession, members, "groups")
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    met = placed.withColumn("pair", F.explode(pairs)).select("hub", "key", "pair.i", "pair.j")

    def link(group: pa.Table) -> pa.Table:
        keys, sizes = group.column("key").to_numpy(), group.column("n").to_numpy().astype(np.int64)
        shared = group.column("shared").to_pylist()
        order = np.lexsort((keys, keys != group.column("hub")[0].as_py()))
        links = links_within(keys[order], sizes[order], [_unpack(shared[i]) for i in order])
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    # a set may have come from several tasks
    grouped = sets.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("n").alias("n"), F.first("shared").alias("shared"))
    return met.join(grouped, "key").groupBy("hub", "i", "j").applyInArrow(link, "a long, b long")


def near_copy_classes(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key that a text is linked with directly or through others.

    Texts with equal sets are linked.  Null texts and texts without words have
    no shingles and stand alone.
    """
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(texts_of(batch, "text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())], ["doc", "n_shingles", "set"])

    spark = df.sparkSession
    kind = df.schema[key].dataType.simpleString()
    rows = spread(df.select(F.col(key).alias("doc"), F.col(text).alias("text")))
    documents = materialize(spark, rows.mapInArrow(describe, f"doc {kind}, n_shingles long, set long"), "sets")
    sets = materialize(spark, shared_sets(df, text, key, copied_sets(documents)), "shared_sets")
    roots = connected_components(set_links(sets))
    classed = documents.join(roots, F.col("set") == F.col("node"), "left").withColumn("class", F.coalesce("root", "set"))
    least = classed.filter("class is not null").groupBy(F.col("class").alias("_class")).agg(F.min("doc").alias("_least"))
    joined = classed.join(least, F.col("class") == F.col("_class"), "left")
    return joined.select(F.col("doc").alias(key), "n_shingles", F.coalesce("_least", "doc").alias("component_id"))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copy_classes(read_corpus_table(spark, tables_dir, "documents"), "doc_id", "text")
