"""Encoding, packing, fingerprints, quality and page text, on texts invented for the test."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteoflux.llm.bpe import encode_texts
from meteoflux.llm.fingerprints import compare_versions, edited_text
from meteoflux.llm.html_text import aligned, extract_main_text, own_lines, text_lines
from meteoflux.llm.packing import Limits, pack_texts, pack_vectors
from meteoflux.llm.quality_model import score_texts, train_quality_network
from meteoflux.llm.quality_rules import judge_quality
from meteoflux.llm.sharding import jump_shard, number_rows
from meteoflux.llm.url_filters import SITE_RULES, UrlRule, judge_urls

TEXTS = [None, "", "  a  b   c ", " \n x \n\n  y\t z  ", "a<|endoftext|>b \n<|endoftext|> q  ", "ΑΣ ΌΣΟΣ é ́x a\x1cb\x1d c\x85d\xa0e  f",
         "aaaaaaaaaaaaaaaaaaaaaa aaaa bbbb, (aaaa).", "日本語テキスト 12345 don't I'LL", "x" * 3000 + "ab" * 2000, "İstanbul ǅ ß ﬁ", "a  b", "tail ", "tail  ",
         "\n lead", "The quick brown fox; the lazy dog.\n" * 40]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_the_library(rows):
    own = tokenizer("word_bpe_49k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for r in encode_texts(rows, "text", path, ["doc_id"]).collect():
        ids = own.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == own.decode(ids, skip_special_tokens=False), r.doc_id


def test_packed_pieces_hold_every_token_once(rows):
    own = tokenizer("byte_bpe_50k.json")
    packed = pack_texts(rows, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).toPandas()
    for doc, pieces in packed.sort_values("start").groupby("doc_id"):
        ids = np.array(own.encode(TEXTS[doc] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert b"".join(pieces["ids"]) == ids.tobytes() and set(pieces["doc_tokens"]) == {len(ids)}
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 1024
    assert packed["doc_id"].nunique() == len(TEXTS)


def test_packing_keeps_every_limit():
    rng = np.random.default_rng(3)
    tokens = rng.integers(1, 900, 500)
    sizes = np.stack([tokens, np.ones(500), rng.integers(0, 500, 500).clip(max=tokens)], axis=1).astype(float)
    limits = Limits(tokens=1000, segments=4, loss_tokens=600)
    sequences = pack_vectors(sizes, limits)
    assert sorted(i for s in sequences for i in s) == list(range(500))
    assert all((sizes[s].sum(axis=0) <= limits.vector()).all() for s in sequences)
    assert len(sequences) <= 1.1 * max((sizes.sum(axis=0) / limits.vector()).max(), 1) + 1
    with pytest.raises(ValueError):
        pack_vectors(np.array([[1001.0, 1, 0]]), limits)


def test_fingerprints_find_shared_paragraphs(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(8)) + "."
    texts = {i: " ".join(sentence() for _ in range(rng.randrange(0, 60))) for i in range(40)} | {40: None, 41: "same. text.", 42: "same. text."}
    got = {r.doc_id: r for r in compare_versions(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "doc_id", "text").collect()}
    assert len(got) == len(texts)
    for k, r in got.items():
        own, following = texts[k] or "", texts[k - 1 if k else max(texts)] or ""
        assert r.n_chars == len(own) and r.edited == edited_text(own, following)
        parts = [{p for p in re.split(r"(?<=\.)\s*", t) if p} for t in (own, following)]
        assert r.near_next == pytest.approx(len(parts[0] & parts[1]) / len(parts[0] | parts[1]) if parts[0] | parts[1] else 1.0)
    assert got[42].near_next == 1.0 and got[41].fingerprint == got[42].fingerprint
    long = [r for r in got.values() if r.n_chars > 1500]
    assert long and all(0.3 < r.near_edited < 0.8 for r in long)


def test_quality_network_tells_held_out_texts_apart(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randrange(2, 8)))
    good = lambda: " ".join(word() for _ in range(rng.randrange(5, 300))) + "."
    bad = lambda: " ".join(word() + rng.choice(["###", "$$$", "%%%"]) for _ in range(rng.randrange(5, 300)))
    texts = [(i, good() if i % 3 else bad()) for i in range(500)]
    docs = spark.createDataFrame([*texts, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(500)] + [(500, None), (None, 1), (900, 1)], "doc_id long, quality int")
    scores = score_texts(docs, "text", train_quality_network(docs, labels)).collect()
    held = [r for r in scores if r.doc_id < 500 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(held) > 80 and sum((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == 502


def test_quality_counts_equal_a_plain_count(spark):
    good = " ".join(f"word{i}" for i in range(80))
    texts = TEXTS + ["a b c a b c", "x\nx\n\nx\ny", "a # b $$ <|>", good, good + " ###" * 40] + [f"{good} {i}" for i in range(300)]
    df = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "id long, text string, lang string, source string")
    got = {r.id: r for r in judge_quality(df, ["id"]).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, i
    assert got[texts.index(good)].kept and not got[texts.index(good) + 1].kept and not got[0].kept


def test_small_sources_are_judged_by_their_own_documents(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    code = " ".join(f"x{i} & y{i} | z{i};" for i in range(40))
    rows = [(i, plain + f" {i}", "en", "web") for i in range(300)] + [(300 + i, code + f" {i}", "en", "code") for i in range(5)] + [(305, code, None, None)]
    judged = judge_quality(spark.createDataFrame(rows, "id long, text string, lang string, source string"), ["id"])
    assert judged.filter("not kept").count() == 0


def test_appending_a_shard_moves_keys_only_into_it(spark):
    keys = spark.range(4000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    counts = [1, 2, 8, 9, 40, 41]
    rows = keys.select(*[jump_shard(F.col("id"), n).alias(f"n{n}") for n in counts]).collect()
    for few, more in ((1, 2), (8, 9), (40, 41)):
        moved = [r[f"n{more}"] for r in rows if r[f"n{few}"] != r[f"n{more}"]]
        assert set(moved) == {few} and abs(len(moved) - 4000 / more) < 5 * (4000 / more) ** 0.5
    slots = number_rows(keys.union(keys).withColumn("shard", jump_shard(F.col("id"), 8)), "shard", "id").groupBy("shard").agg(F.collect_list("slot").alias("s"))
    assert all(sorted(r.s) == list(range(len(r.s))) for r in slots.collect())


def test_longest_site_rule_decides(spark):
    urls = {
        "http://a.example.net/en/1?x": ("example.net/en/", "allow"), "http://example.NET/en": ("net/", "block"), "https://badexample.com/de/1": (None, "allow"),
        "http://x.example.com/de/": ("example.com/de/", "block"), "http://q.org/fr/9#t": ("org/fr/", "allow"), "http://big-casino.org/a": (None, "block"),
        "http://casinos.org/": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "http://net": ("net/", "block"),
    }
    df = spark.createDataFrame([(u, "kept") for u in urls], "url string, action string")
    judged = judge_urls(df, "url", SITE_RULES + (UrlRule("casino", "block", "word"),)).collect()
    assert {r.url: (r.rule, r.verdict) for r in judged} == urls
    assert {r.action for r in judged} == {"kept"}


def test_page_text_without_its_frame(spark):
    frame = "<div>Site name</div><p>All rights reserved</p>"
    pages = [(i, f"http://h.org/a/{i}", f"<html><script>var a='</p>'</script>{frame}<p>Own   text {i} &amp; more<br>line</p></html>") for i in range(30)]
    pages += [(40, "http://h.org/z", "<nav>menu</nav><article><h1>T</h1><p>A<p>B</p><div class='comments'>no</div></article><footer>f</footer>"), (41, None, None), (42, "x", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html").collect()}
    assert got == {i: f"Own text {i} & more line" for i in range(30)} | {40: "T\n\nA\n\nB", 41: "", 42: ""}


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>Text</p></main><div class='sidebar'>no</div></div>",
    "<a>Skip</a><div id='page' class='has-header'><article><p>Text</p><div class='share'>no</div></article><div id='comments'><article>no</article></div></div>",
    "<main><div class='breadcrumbs'>no</div><div class='with-sidebar'><article>Text</article></div></main>",
    "<div class='post'>Text</div><div id='comments'><article>no</article></div>",
    "<article>Text</article><div class='sidebar'><article>no</article></div>",
    "<article><p>Te<span class='share'>no</span>xt</p></article>",
    "<div class='has-header'><p>Text</p><div class='menu'>no</div></div>",
    "<div class='site-header'>no</div><article><header class='entry-header'><h1>Text</h1></header></article>",
    "<article><div class='section-header'><h2>Text</h2></div><div class='newsletter'>no</div></article>",
    "<div id='banner'>no</div><div class='post'><div class='post-header'>Text</div></div><div class='footer'>no</div>",
])
def test_marked_wrappers_keep_the_text_they_hold(page):
    assert own_lines(text_lines(page), []) == ["Text"]


def test_near_equal_neighbours_keep_their_text():
    body = [f"Paragraph {i} of a story that two sites print." for i in range(8)]
    page = lambda day: [(t, False) for t in ["Home", "About", f"Printed on day {day}", *body]]
    other = [(t, False) for t in ["Home", "About", "Quite another story, told at some length."]]
    assert own_lines(page(1), [page(2)]) == [t for t, _ in page(1)]
    assert own_lines(page(1), [page(2), other]) == ["Printed on day 1", *body]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(8)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randrange(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        common, rest = [a[i] for i in sorted(aligned(a, b))], iter(b)
        assert len(common) == best[-1][-1] and all(x in rest for x in common)
