"""Property checks with generated inputs, each example evaluated in one Spark job."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoflux.functions.calendar import temp_bin
from meteoflux.functions.measures import measure_value
from tests.test_parsers_brute_force import valid_number

MEASURE_ALPHABET = "0123456789+-.eE _f,\r\tnaiNIxX"
measure_texts = st.one_of(
    st.text(alphabet=MEASURE_ALPHABET, max_size=8),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-10**12, max_value=10**12).map(str),
    st.decimals(allow_nan=False, allow_infinity=False, places=3).map(lambda d: f" {d} "),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(measure_texts, min_size=1, max_size=300))
def test_measure_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", measure_value(F.col("t")).alias("v")).collect()}
    for i, text in enumerate(texts):
        expected = valid_number(text)
        assert got[i] == expected, (text, got[i], expected)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=-500, max_value=1500), min_size=1, max_size=300), st.sampled_from([1, 2, 5, 10]))
def test_temperature_bin_bounds_the_value(spark, tenths, size):
    values = [t / 10 for t in tenths]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    for row in df.select("t", temp_bin(F.col("t"), size).alias("b")).collect():
        assert row.b <= row.t < row.b + size and row.b % size == 0


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 10**6)), min_size=1, max_size=200))
def test_top_terms_conserve_counts(spark, pairs):
    from meteoflux.operators.topk import top_terms_other

    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(k, v % 7, base) for k, v in pairs], "parent string, term int, ts timestamp")
    counts = df.groupBy("parent", "term").agg(F.count("*").alias("n"))
    merged = top_terms_other(counts.withColumn("term", F.col("term").cast("string")), ["parent"], "term", "n", 3)
    before = {r.parent: r.s for r in counts.groupBy("parent").agg(F.sum("n").alias("s")).collect()}
    after = {r.parent: r.s for r in merged.groupBy("parent").agg(F.sum("n").alias("s")).collect()}
    assert before == after
    assert all(r.c <= 4 for r in merged.groupBy("parent").agg(F.count("*").alias("c")).collect())
