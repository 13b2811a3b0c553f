"""Byte-pair encoding that guesses whole tokens first and merges only where the guess is wrong.

Longest matches propose a word's tokens.  The proposal is what merging would
give if no two neighbours could have merged across their border, which is tested
for all neighbours of many words at once.  Words that fail are merged exactly.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoflux.llm.batches import text_slices, texts_of
from meteoflux.llm.tables import read_corpus_table, refuse_clashes, spread

_NEVER = np.iinfo(np.int64).max
#: Stands for the end of a word inside vocabulary entries; no byte-level symbol uses it.
_END = "\x00"
#: Words up to this many symbols look for their next merge among all neighbours; longer ones keep a heap.
_SHORT = 32
#: Known pieces of text a worker keeps before it starts afresh.
_PIECES = 400_000


class MergeRules:
    """A vocabulary and its merges in order, with the border test."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        mark = lambda t: t[: -len(suffix)] + _END if suffix and t.endswith(suffix) and t != suffix else t
        self.ids = {mark(t): i for t, i in vocab.items()}
        self.suffix, self.longest = suffix, max(map(len, self.ids))
        n = max(vocab.values()) + 1
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.rank = np.full(n, -1)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        sides = [(self.ids[mark(a)], self.ids[mark(b)], self.ids[mark(a + b)]) for a, b in pairs]
        self.merged = {(a, b): (r, t) for r, (a, b, t) in enumerate(sides)}
        self.rank_of, self.results = {pair: r for pair, (r, _) in self.merged.items()}.get, [t for _, _, t in sides]
        a, b, t = np.array(sides, dtype=np.int64).reshape(-1, 3).T
        self.left[t], self.right[t], self.rank[t] = a, b, np.arange(len(a))
        self.width = n
        keys = a * n + b
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # a token stands for its own text only if merging its halves is undisturbed
        alone = self.apart(a, b, self.rank[t]) & (self.rank[a] < self.rank[t]) & (self.rank[b] < self.rank[t])
        self.whole = np.ones(n, dtype=bool)
        for x, y, z, ok in zip(a.tolist(), b.tolist(), t.tolist(), alone.tolist()):
            self.whole[z] = ok and self.whole[x] and self.whole[y]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(a), _NEVER)
        key = a * self.width + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], _NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """For each pair of neighbours, whether no merge crosses their border before rank ``until``.

        The parts on ``a``'s right edge each last from their own merge to the
        next one on that edge, and so do those on ``b``'s left edge.  A merge of
        two such parts happens if its rank comes before either is used up; at
        equal rank the merge further left goes first.
        """
        ok = np.ones(len(a), dtype=bool)
        x, x_until = a, np.broadcast_to(until, a.shape)
        while (x >= 0).any():
            y, y_until = b, np.broadcast_to(until, a.shape)
            while (y >= 0).any():
                r = np.where((x >= 0) & (y >= 0), self._ranks(x, y), _NEVER)
                ok &= ~((r < x_until) & (r <= y_until) & (r < _NEVER))
                y_until, y = self.rank[y], np.where(y >= 0, self.left[y], -1)
            x_until, x = self.rank[x], np.where(x >= 0, self.right[x], -1)
        return ok

    def propose(self, word: str) -> list[int] | None:
        """Longest matches from the left, or None where a symbol is unknown."""
        out, at, n, ids = [], 0, len(word), self.ids
        while at < n:
            for end in range(min(n, at + self.longest), at, -1):
                token = ids.get(word[at:end])
                if token is not None and not (end == n - 1 and word[end] == _END):
                    out.append(token)
                    at = end
                    break
            else:
                return None
        return out

    def merge(self, word: str) -> list[int]:
        """The word's tokens by the merges themselves, lowest rank first, leftmost first."""
        symbols = list(word[:-1]) if word.endswith(_END) else list(word)
        if word.endswith(_END):
            symbols[-1] += _END
        parts = [self.ids[s] for s in symbols if s in self.ids]
        if len(parts) <= _SHORT:
            rank_of, results = self.rank_of, self.results
            near = [rank_of(p, _NEVER) for p in zip(parts, parts[1:])]
            while near and (rank := min(near)) < _NEVER:
                i = near.index(rank)
                parts[i : i + 2] = [results[rank]]
                del near[i]
                if i:
                    near[i - 1] = rank_of((parts[i - 1], parts[i]), _NEVER)
                if i < len(near):
                    near[i] = rank_of((parts[i], parts[i + 1]), _NEVER)
            return parts
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(*self.merged[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merged]
        heap = [(r, i, t, a, b) for r, t, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, t, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue  # one of the two has merged since
            parts[i], parts[j], after[i] = t, -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(parts) and (hit := self.merged.get((parts[k], parts[after[k]]))):
                    heapq.heappush(heap, (hit[0], k, hit[1], parts[k], parts[after[k]]))
        return [p for p in parts if p >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Tokens of many words: all proposals are tested together, the failing words merged."""
        guesses = [self.propose(w) for w in words]
        sizes = np.array([len(g or ()) for g in guesses], dtype=np.int64)
        flat = np.fromiter((t for g in guesses for t in g or ()), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        wrong = np.array([g is None for g in guesses], dtype=bool)
        wrong[owner[~self.whole[flat]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * self.width + flat[inner + 1], return_inverse=True)
        wrong[owner[inner[~self.apart(pairs // self.width, pairs % self.width)[which]]]] = True
        for i in np.flatnonzero(wrong):
            guesses[i] = self.merge(words[i])
        return guesses


class BpeCodec:
    """Encodes and decodes like the tokenizer that a ``tokenizers`` JSON text describes, without truncation or padding."""

    def __init__(self, settings: str):
        spec = json.loads(settings)
        model = spec["model"]
        unusual = [k for k in ("unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges", "dropout") if model.get(k)]
        if model["type"] != "BPE" or unusual or spec["decoder"] or spec["post_processor"]:
            raise ValueError("only plain BPE vocabularies without decoder and post-processor are supported")
        own = Tokenizer.from_str(settings)
        self.normalize = own.normalizer.normalize_str if own.normalizer else str
        self.words = own.pre_tokenizer.pre_tokenize_str
        letters = string.ascii_letters
        self.plain_letters = [w for w, _ in self.words(self.normalize(letters + ".,"))] == [letters.lower(), ".,"]
        self.rules = MergeRules(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = {i: t + " " for i, t in names.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pieces: dict[str, bytes] = {"": b""}
        self.decoded: dict[str, str] = {"": ""}
        self.tokens: dict[str, list[int]] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces between white space, across which neither words nor normalization reach."""
        if len(self.pieces) + len(pieces) > _PIECES:
            self.pieces, self.decoded = {"": b""}, {"": ""}
        if len(self.tokens) > _PIECES:
            self.tokens = {}
        end = _END if self.rules.suffix else ""
        plans, special, ids_of = [], self.special, self.tokens
        for piece in pieces:
            if self.plain_letters and piece.isascii():
                letters = piece.rstrip(".,")
                if letters.isalpha():  # most pieces: the library need not be asked
                    marks = piece[len(letters) :]
                    plans.append([letters.lower() + end, marks + end] if marks else [letters.lower() + end])
                    continue
            plan = []
            for part in self.special_pattern.split(piece) if self.special_pattern and "<" in piece else [piece]:
                if part in special:
                    plan.append(special[part])
                elif part:
                    plan += [w + end for w, _ in self.words(self.normalize(part))]
            plans.append(plan)
        new = list({w for plan in plans for w in plan if isinstance(w, str) and w not in ids_of})
        ids_of.update(zip(new, self.rules.encode(new)))
        known, decoded, name = self.pieces, self.decoded, self.names.__getitem__
        for piece, plan in zip(pieces, plans):
            ids = ids_of.get(plan[0]) if len(plan) == 1 else None
            if ids is None:
                ids = [t for w in plan for t in (ids_of[w] if isinstance(w, str) else [w])]
            known[piece] = array("i", ids).tobytes()
            decoded[piece] = "".join(map(name, ids))

    def encode_batch(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Packed 32-bit ids of every text, and the text they decode to: token texts joined by blanks."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.pieces
        new = list({p for s in split for p in s if p not in known})
        if new:
            if len(known) + len(new) > _PIECES:
                new = list({p for s in split for p in s if p})
            self._learn(new)
        ids, decoded = self.pieces.__getitem__, self.decoded.__getitem__
        return [b"".join(map(ids, s)) for s in split], ["".join(map(decoded, s))[:-1] for s in split]


_codecs: dict[int, BpeCodec] = {}


def _codec(settings: str) -> BpeCodec:
    """One codec per worker process and vocabulary: its tables and known pieces serve all tasks there."""
    key = hash(settings)
    if key not in _codecs:
        _codecs[key] = BpeCodec(settings)
    return _codecs[key]


def encode_texts(df: DataFrame, text: str, tokenizer_file: str, keys: list[str]) -> DataFrame:
    """Columns ``keys`` with ``ids`` (array of token ids) and ``decoded`` (the text they decode to).

    ``tokenizer_file`` is read here, on the driver, and travels with the tasks,
    which share no folder.  Null texts count as empty and have no tokens.  Keys
    named ``ids`` or ``decoded`` are refused.
    """
    refuse_clashes(df.select(*keys), ["ids", "decoded", "_text"])
    with open(tokenizer_file, encoding="utf-8") as f:
        settings = df.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(settings.value)
        for batch in text_slices(batches, "_text"):
            packed, decoded = codec.encode_batch(texts_of(batch, "_text"))
            ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), dtype="<i4")))
            rest = batch.drop_columns("_text")
            yield pa.RecordBatch.from_arrays([*rest.columns, ids, pa.array(decoded, pa.string())], [*rest.schema.names, "ids", "decoded"])

    rows = spread(df.select(*keys, F.col(text).alias("_text")))
    out = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    return rows.mapInArrow(encode, f"{out}, ids array<int>, decoded string")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    docs = read_corpus_table(spark, tables_dir, "documents")
    encoded = encode_texts(docs, "text", os.path.join(folder, "word_bpe_49k.json"), ["doc_id"])
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
