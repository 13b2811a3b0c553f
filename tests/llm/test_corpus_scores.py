"""Spelling variants, importance resampling and language-model scores against plain Python, on texts invented for the test."""

import collections
import hashlib
import math
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoflux.llm import importance, language_model, spelling
from meteoflux.llm.attention import CONTEXT, SCORED, AttentionLearner, AttentionModel
from meteoflux.llm.suffix_search import near_pairs

TEXTS = "key long, text string"


def differ_once(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def same_end(a, b):
    return len(os.path.commonprefix([a[::-1], b[::-1]]))


@pytest.mark.parametrize("seed", range(12))
def test_index_finds_every_pair_with_one_error_outside_the_exact_part(seed):
    rng = random.Random(seed)
    letters = "abcdé"[: rng.randrange(1, 6)]
    words = list({"".join(rng.choices(letters, k=rng.randrange(1, rng.choice([4, 8, 30])))) for _ in range(100)})
    exact = np.array([rng.randrange(0, len(w) + 1) for w in words])
    i, j = near_pairs(words, exact, slice_letters=rng.choice([5, 50, 1 << 17]))
    pairs = [(a, b) for a in range(len(words)) for b in range(len(words)) if differ_once(words[a], words[b]) and same_end(words[a], words[b]) >= exact[a]]
    assert sorted(zip(i.tolist(), j.tolist())) == pairs


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    counts = {"".join(rng.choices("anrsté", k=rng.randrange(2, 9))): int(10 ** rng.uniform(0.3, 5)) for _ in range(900)}
    counts |= {"abababababab": 5, "ababababab": 60, "bababababab": 700, "q" * 3000: 2, "q" * 3001: 50}
    near = {w: [v for v in counts if differ_once(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {r.word: tuple(r) for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert got == {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len(form) > 100
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_slips_drop_the_letter_that_key_and_word_decide(spark):
    words = [(k, w) for k in range(80) for w in ("élémentaire", "running")] + [(None, "running")]
    rows = spark.createDataFrame(words, "key long, word string").withColumn("slip", spelling.with_slips(F.col("key"), F.col("word"))).collect()
    for key, word, slip in rows:
        h = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
        assert slip == (word[: h % len(word)] + word[h % len(word) + 1 :] if h % 31 == 0 else word)
    assert any(r.slip != r.word for r in rows)


def test_the_kth_key_and_ranks_of_a_table_with_ties(spark):
    rng = random.Random(2)
    values = [(rng.randrange(40), rng.choice([None, *range(30)])) for _ in range(1500)]
    df = spark.createDataFrame(values, "high long, key long").select(F.struct("high", "key").alias("k"))
    ordered = sorted(values, key=lambda v: (v[0], -1 if v[1] is None else v[1]))
    for k in (1, 2, 700, 1500):
        assert tuple(importance.kth_smallest(df, "k", k)) == ordered[k - 1]
    with pytest.raises(ValueError):
        importance.kth_smallest(df, "k", 1501)
    ranked = importance.number_in_order(df, "k").orderBy("rank").collect()
    assert [(tuple(r.k), r.rank) for r in ranked] == [(v, i + 1) for i, v in enumerate(ordered)]


def test_resampling_equals_plain_python(spark):
    rng = random.Random(7)
    words = ["data", "Weather", "sun", "rain", "été", "x1", "stock", "bond"]
    texts = [(i, " ".join(rng.choices(words[i % 3 :], k=rng.randrange(0, 60)))) for i in range(300)]
    texts += [(300, None), (301, ""), (5, texts[5][1]), (None, texts[6][1])]
    target = [("sun rain Sun. sun-rain",)]
    bucket = lambda w: zlib.crc32(w.encode()) % 50
    features = lambda t: [bucket(w) for w in "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()]
    ours, theirs = (collections.Counter(b for t in rows for b in features(t)) for rows in ([t for _, t in texts], target[0]))
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 50) / ((ours[b] + 1) * (theirs.total() + 50)))) for b in range(50)]
    want = []
    for key, t in texts:
        f = features(t)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // max(1, len(f))
        want.append([key, "kept", len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    first = sorted((r for r in want if r[2] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for i, r in enumerate(first[: len(first) // 10]):
        r[5] = i + 1
    df = spark.createDataFrame(texts, TEXTS).withColumn("bucket", F.lit("kept"))
    gains = importance.bucket_gains(importance.bucket_counts(df, "text", 50), importance.bucket_counts(spark.createDataFrame(target, "text string"), "text", 50))
    got = importance.draw_by_weight(importance.weigh_texts(df, "text", gains), "key").drop("n_words").collect()
    assert sorted(map(repr, map(list, got))) == sorted(map(repr, want))
    none = spark.createDataFrame([], TEXTS)
    assert importance.draw_by_weight(importance.weigh_texts(none, "text", gains), "key").count() == 0
    with pytest.raises(ValueError, match="weight"):
        importance.weigh_texts(df.withColumn("Weight", F.lit(1)), "text", gains)


def test_language_model_counts_and_held_out_likelihood(spark, monkeypatch):
    rng = random.Random(3)
    nouns, verbs = ["cat", "dog", "bird", "horse"], ["eats", "sees", "likes"]
    sentence = lambda: f"The {rng.choice(nouns)} {rng.choice(verbs)} the {rng.choice(nouns)} ."
    texts = [(i, " ".join(sentence() for _ in range(rng.randrange(1, 30)))) for i in range(400)]
    texts += [(400, None), (401, ""), (402, "zebra x \x0b unseen"), (403, "w" * 5000), (0, texts[0][1]), (None, "The cat")]
    monkeypatch.setattr(language_model, "SENT_WORDS", 6)  # the others are joined
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    training = ~language_model.held_out(F.col("key"))
    df = spark.createDataFrame(texts, TEXTS).withColumn("words", F.lit("kept"))
    got = language_model.score_texts(df, "text", training, ranks).collect()
    seen = lambda key: key is None or zlib.crc32(str(key).encode()) % 7 != 2
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    counts = collections.Counter(w for k, t in texts if seen(k) for w in tokens(t))
    most = counts.total() + len(counts) + 1
    want = sorted((str(k), "kept", len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), counts.total(),
                   round(sum(math.log10((counts[w] + 1) / most) for w in tokens(t)), 6)) for k, t in texts)
    assert sorted((str(r.key), r.words, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    held = [r for r in got if not seen(r.key) and r.key < 400]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)  # both are negative: word order is learnt
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert language_model.score_texts(df.limit(0), "text", training, ranks).count() == 0


def test_attention_learns_from_texts_beyond_its_first_windows(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    df = spark.createDataFrame([(i, f"{a} {b} " * 40) for i in range(60) for a, b in [("red", "apple"), ("blue", "river"), ("old", "stone")]], TEXTS)
    model = language_model.train_attention(df, "text", spark.sparkContext.broadcast(ranks), texts=1, windows=1)
    reader = language_model.SubwordReader(ranks)
    for text in (b"red apple red apple red apple", b"blue river blue river blue river", b"old stone old stone old stone"):
        read = language_model.read_texts([text], reader)
        by_token = model.log10_scores(read.tokens, *read.token_bounds())
        assert by_token[2:-1].min() > -1.5  # a token never met has less than -4


def test_learner_hands_over_its_changes_in_small_parts():
    learner = AttentionLearner(AttentionModel(20_000))
    learner.learn(np.random.default_rng(0).integers(0, 20_000, (1_500, CONTEXT + SCORED + 1)))
    whole = next(iter(learner.changes()))
    tracemalloc.start()
    rows, gained = 0, 0.0
    for part, tokens, learnt in learner.changes(64):
        assert set(tokens % 64) == {part}
        rows, gained = rows + len(tokens), gained + learnt.sum(dtype=float)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(whole[1]) > 19_000
    assert math.isclose(gained, whole[2].sum(dtype=float), rel_tol=1e-6)
    assert most < whole[2].nbytes / 8
