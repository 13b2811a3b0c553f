"""Spelling variants: rare words at one edit from a much more frequent one."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.suffix_search import near_pairs
from meteoflux.llm.tables import ascii_lower, read_corpus_table, spread
from meteoflux.session import materialize

#: Letters of the Latin alphabets of Western Europe.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A word's usual form occurs at least so many times as often.
TIMES = 10
#: Letters that a task compares at once; words that share a half stay together.
BLOCK_LETTERS = 1 << 17
#: One letter in so many words is left out, see ``with_slips``.
SLIP_EVERY = 31


def word_runs(text: Column) -> Column:
    """All runs of letters of a text, A-Z read as a-z."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(LETTERS), F.lit(0))


def with_slips(key: Column, word: Column, every: int = SLIP_EVERY) -> Column:
    """The word, or in one case of ``every`` the word without one letter; the key and the word decide.

    Gives a corpus typing errors that are the same in every run.
    """
    number = F.crc32(F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (number % F.length(word)).cast("int")
    return F.when(number % every == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def count_words(words: DataFrame, word: str, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of every word that is long and frequent enough."""
    long_enough = words.filter(F.length(word) >= least_letters)
    return long_enough.groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of ``half``, in tables of about ``BLOCK_LETTERS`` letters that never part equal ones."""
    held, letters = [], 0
    for batch in batches:
        held.append(batch)
        letters += batch.column("read").nbytes
        if letters < BLOCK_LETTERS:
            continue
        half = np.concatenate([b.column("half").to_numpy() for b in held])
        cut = int(np.searchsorted(half, half[-1])) if np.all(half[:-1] <= half[1:]) else 0
        if cut:
            table = pa.Table.from_batches(held)
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            letters = sum(b.column("read").nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def _near(rows: pa.Table, times: int) -> pa.RecordBatch:
    """Number of near words, and the most frequent one that may be its usual form, of every row that has any."""
    read, turned, n, exact = (rows.column(c).to_pylist() for c in ("read", "turned", "n", "exact"))
    turned, n, exact = np.array(turned), np.array(n), np.array(exact)
    words = [w[::-1] if t else w for w, t in zip(read, turned)]
    out = []
    for way in (False, True):
        own = np.flatnonzero(turned == way)
        if not len(own):
            continue
        texts = [read[i] for i in own.tolist()]
        i, j = near_pairs(texts, exact[own])
        size = np.array([len(t) for t in texts])
        right = exact[own][i] == np.minimum(size[i], size[j]) // 2
        i, j = i[right], j[right]
        if way:  # pairs that agree in their other half, too, were found there
            half = exact[own][i].tolist()
            new = np.array([texts[a][:k] != texts[b][:k] for a, b, k in zip(i.tolist(), j.tolist(), half)], dtype=bool)
            i, j = i[new], j[new]
        i, j = own[i], own[j]
        found = np.bincount(i, minlength=len(n))
        usual: dict[int, tuple[int, str]] = {}
        often = n[j] >= times * n[i]
        for a, b in zip(i[often].tolist(), j[often].tolist()):
            usual[a] = min(usual.get(a, (0, "")), (-int(n[b]), words[b]))
        out += [(words[a], int(found[a]), *usual.get(a, (None, None))) for a in np.flatnonzero(found).tolist()]
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(kinds)], ["word", "n_near", "minus_n", "form"])


def near_words(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``minus_n`` and ``form``) of every word with a word at one edit from it.

    ``words`` holds distinct ones of two letters or more, with their ``n``.  Two
    such words agree in the first or in the last half of the shorter one.  Words
    are therefore sent to where all words with the same half are, once for
    either end, and searched there by one exact half and one error in the other.
    A word of even length has two sizes of half: with shorter words, and others.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            yield _near(rows, times)

    size = F.length("word")
    exact = F.when(size % 2 == 0, F.array(size / 2, size / 2 - 1)).otherwise(F.array((size - 1) / 2))
    way = lambda turned, read: F.struct(F.lit(turned).alias("turned"), read.alias("read"))
    sent = words.select("word", "n", F.explode(exact.cast("array<int>")).alias("exact"))
    sent = sent.select("n", "exact", F.inline(F.array(way(False, F.col("word")), way(True, F.reverse("word")))))
    half = F.substring("read", F.length("read") - F.col("exact") + 1, F.col("exact"))
    sent = sent.withColumn("half", F.xxhash64("turned", "exact", half)).repartition("half").sortWithinPartitions("half")
    found = sent.mapInArrow(compare, "word string, n_near long, minus_n long, form string")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct("minus_n", "form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word`` and ``n``, distinct words).

    A word's form is the most frequent word at one edit from it, of equals the
    first in code-point order, if it occurs at least ``times`` as often; its
    root is where the forms lead.  Words without a form are their own root.
    """
    spark = words.sparkSession
    near = near_words(words, times).select(F.col("word").alias("_word"), "n_near", F.col("best.form").alias("form"), (-F.col("best.minus_n")).alias("form_n"))
    near = materialize(spark, near, "near_words")
    links = near.filter("form is not null").select(F.col("_word").alias("_from"), F.col("form").alias("root"))
    # each form occurs ``times`` as often as the one before it, which bounds the way; every pass doubles the steps taken
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, times)) + 1))):
        on = links.select(F.col("_from").alias("_next"), F.col("root").alias("_root"))
        links = links.join(on, F.col("root") == F.col("_next"), "left").select("_from", F.coalesce("_root", "root").alias("root"))
        links = materialize(spark, links, "roots")
    known = words.join(near, F.col("word") == F.col("_word"), "left").join(links, F.col("word") == F.col("_from"), "left")
    return known.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def document_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, with a few typing errors added by rule."""
    docs = spread(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    runs = docs.select("doc_id", F.explode(word_runs(F.col("text"))).alias("word")).filter(F.length("word") >= LEAST_LETTERS)
    words = count_words(runs.select(with_slips(F.col("doc_id"), F.col("word")).alias("word")), "word")
    return group_variants(materialize(spark, words, "words"))
