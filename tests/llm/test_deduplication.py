"""Near copies and repeated passages against brute force, on texts invented for the test."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_near_copies, without_repeated_passages
from meteoflux.llm import near_copies
from meteoflux.llm.components import connected_components
from meteoflux.llm.near_copies import near_copy_classes, shared_sets
from meteoflux.llm.repeated_passages import front_coded, decoded_run, merge_runs, remove_repeats


def roots(nodes, links):
    """Smallest member of each connected class, by plain union."""
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    out = {}
    for i in range(40):
        out[i] = " ".join(rng.choices(vocabulary, k=rng.randrange(1, 90)))
    base = rng.choices(vocabulary, k=80)
    for i in range(40, 120):  # a large family of near copies, some just beyond the limit
        words = list(base)
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out[i] = " ".join(words).upper() if i % 9 == 0 else "\t".join(words)
    for i in range(120, 150):  # a passage that different texts quote
        out[i] = " ".join(rng.choices(vocabulary, k=15)) + " " + passage
    out |= {150: None, 151: "", 152: " \n ", 153: "one two", 154: "One  two", 155: "one two three", 156: out[3], 157: "x" * 3000, 158: "é ü é ü é ü é"}
    return out


def test_near_copy_classes_equal_brute_force(spark, texts):
    sets = {}
    for k, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    df = spark.createDataFrame(list(texts.items()), "component_id long, text string").withColumn("n", F.lit(None).cast("int"))
    got = {r[0]: (r.n_shingles, r[2]) for r in near_copy_classes(df, "component_id", "text").collect()}
    want = roots(sets, links)
    assert got == {k: (len(s), want[k]) for k, s in sets.items()}
    assert len(links) > 300


def test_rows_loaded_several_times_link_no_half_similar_texts(spark):
    words = [f"w{i}" for i in range(90)]
    texts = [(1, " ".join(words[:60])), (2, " ".join(words[20:80]))]
    # every partition holds the same two sets, in one order or the other
    rows = spark.createDataFrame(spark.sparkContext.parallelize(texts + texts[::-1] + texts + texts, 4), "id long, text string")
    got = {(r.id, r.component_id) for r in near_copy_classes(rows, "id", "text").collect()}
    assert got == {(1, 1), (2, 2)}


def test_repeated_texts_are_not_compared_with_each_other(spark, monkeypatch):
    compared, link = [], near_copies.set_links

    def counted(sets):
        compared.append(sets.count())
        return link(sets)

    monkeypatch.setattr(near_copies, "set_links", counted)
    texts = [" ".join(f"t{k}w{i}" for i in range(40)) for k in range(3)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(i, texts[i % 3]) for i in range(24)], 8), "id int, text string")
    got = {(r.id, r.component_id) for r in near_copy_classes(rows, "id", "text").collect()}
    assert got == {(i, i % 3) for i in range(24)}
    assert compared == [0]


def test_near_copies_are_looked_up_by_their_rarest_shingles(spark):
    common = " ".join(f"c{i}" for i in range(120))
    texts = [(f"{common} " + " ".join(f"f{family}w{i}" for i in range(120)) + end,) for end in ("", " end") for family in range(16)]
    sets = shared_sets(spark.createDataFrame(spark.sparkContext.parallelize(texts, 8), "text string"), "text").collect()
    assert len(sets) == 32
    # all texts quote one passage; only the two of a family may meet
    assert max(collections.Counter(h for s in sets for h in s["first"]).values()) == 2


def test_near_copies_of_nothing(spark):
    assert near_copy_classes(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0
    rows = near_copy_classes(spark.createDataFrame([(None, "a b"), (1, None)], "id long, text string"), "id", "text").collect()
    assert sorted(r.n_shingles for r in rows) == [0, 1]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    want = roots({n for e in links for n in e}, links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {n: r for n, r in want.items() if n in got}
    assert set(want) - set(got) == {n for n in want if all(a == b for a, b in links if n in (a, b))}


def remains(texts, length):
    counts = collections.Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for k, t in texts.items():
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[k] = (sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())
    return out


@pytest.mark.parametrize("length", [9, 40, 200])
def test_repeated_passages_equal_brute_force(spark, texts, length):
    rows = dict(texts) | {200: "a" * 500, 201: "ab" * 150, 202: "a" * 9 + "x"}
    df = spark.createDataFrame([(k, v, k) for k, v in rows.items()], "start long, text string, end long")
    cut = remove_repeats(df, "text", length)
    got = {r.start: (r.n_removed, r.n_spans, r.h) for r in cut.withColumn("h", F.sha2("kept", 256)).collect()}
    assert got == remains({k: (v or "").encode() for k, v in rows.items()}, length)


def test_passages_of_repeated_rows_and_of_no_rows(spark):
    rows = spark.createDataFrame([(None, "z" * 12)] * 3 + [(1, "short")], "id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(rows, "text", 10).collect()) == [0, 12, 12, 12]
    assert remove_repeats(rows.limit(0), "text", 10).count() == 0


def test_merged_runs_are_in_order_with_their_common_beginnings():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(0, 80))) for _ in range(n)) for n in (30, 0, 1, 17, 40)]
    coded = []
    for run in runs:
        shared, rest = front_coded(run)
        coded.append(decoded_run(shared.tolist(), [len(s) for s in run], rest))
    heads, merged, before = [iter(r) for r in runs], [], b""
    for run, common in merge_runs(coded):
        merged.append(next(heads[run]))
        length = next((i for i, (x, y) in enumerate(zip(before, merged[-1])) if x != y), min(len(before), len(merged[-1])))
        assert common == length
        before = merged[-1]
    assert merged == sorted(s for r in runs for s in r)


def test_documents_keep_their_own_replacement_characters(spark):
    passage = "".join(chr(0x4E00 + i) for i in range(80))  # three bytes each
    texts = ["a \ufffd b", "x\ufffd" + passage + "é", "y" + passage + "è\ufffd", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in without_repeated_passages(spark, docs, "").collect()}
    # the two last letters share their first byte, which goes with the passage; the other byte is no character
    assert got == {0: ("a \ufffd b", 5), 1: ("x\ufffd", 2), 2: ("y\ufffd", 2), 3: ("", 0)}


def test_one_row_of_each_class_keeps_its_text(spark):
    texts = [" ".join(f"{c}{i}" for i in range(80)) for c in "abc"]
    rows = [(7, texts[0])] * 3 + [(None, texts[1])] * 2 + [(None, texts[1] + " end"), (None, texts[2]), (9, texts[2]), (8, texts[2] + " end")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    once = one_of_near_copies(spark, docs, "")
    got = [(r.doc_id, r.text.removesuffix(" end")) for r in without_repeated_passages(spark, once, "").collect()]
    assert sorted(got, key=str) == sorted([(7, texts[0]), (None, texts[1]), (8, texts[2])], key=str)
