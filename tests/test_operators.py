import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from meteoflux.operators.buckets import decimal_floor, time_bucket
from meteoflux.operators.fill import fill_linear
from meteoflux.operators.latest import latest
from meteoflux.operators.sequences import day_chunk, fill_forward, with_previous
from meteoflux.operators.topk import top_terms_other


def test_top_terms_merge_the_rest(spark):
    counts = spark.createDataFrame(
        [(15, "Estate", 5), (15, "Autunno", 3), (15, "Inverno", 2), (15, "Primavera", 2), (16, "Estate", 1)],
        "temp_bucket BIGINT, season STRING, n BIGINT",
    )
    got = {(r.temp_bucket, r.season): r.n for r in top_terms_other(counts, ["temp_bucket"], "season", "n", 3).collect()}
    assert got == {(15, "Estate"): 5, (15, "Autunno"): 3, (15, "Inverno"): 2, (15, "Other"): 2, (16, "Estate"): 1}


def test_latest_breaks_ties_and_keeps_one_row(spark):
    t = dt.datetime(2024, 1, 1, 12)
    df = spark.createDataFrame([(t, 20.0, 60.0), (t, 21.0, 50.0), (t - dt.timedelta(hours=1), 30.0, 10.0)],
                               "ts timestamp, temperature_c double, humidity_pct double")
    row = latest(df).collect()[0]
    assert (row.temperature_c, row.humidity_pct) == (21.0, 50.0)


def test_linear_fill_bridges_inner_gaps_only(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 0), 10.0), ("a", dt.datetime(2024, 1, 1, 3), 16.0), ("b", dt.datetime(2024, 1, 1, 5), 1.0)],
        "k string, bucket timestamp, v double",
    )
    got = sorted((r.k, r.bucket.hour, r.v, r.is_filled) for r in fill_linear(df, ["k"], "bucket", ["v"], "1 hour").collect())
    assert got == [("a", 0, 10.0, False), ("a", 1, 12.0, True), ("a", 2, 14.0, True), ("a", 3, 16.0, False), ("b", 5, 1.0, False)]


def test_decimal_buckets_put_edges_in_the_upper_bucket(spark):
    df = spark.createDataFrame([(0.3,), (-0.05,), (21.5,), (-0.1,)], "v double")
    assert [r[0] for r in df.select(decimal_floor(F.col("v"), 0.1)).collect()] == [0.3, -0.1, 21.5, -0.1]
    assert [r[0] for r in df.select(decimal_floor(F.col("v"), 5)).collect()] == [0.0, -5.0, 20.0, -5.0]


def test_time_buckets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 13, 47, 5),)], "ts timestamp")
    row = df.select(time_bucket(F.col("ts"), "month"), time_bucket(F.col("ts"), "10 minutes"), time_bucket(F.col("ts"), "week")).first()
    assert row[0] == dt.datetime(2024, 2, 1) and row[1] == dt.datetime(2024, 2, 29, 13, 40) and row[2] == dt.datetime(2024, 2, 26)


def test_previous_row_across_day_chunks_matches_a_plain_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(k, base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5))) for k in ("a", "b") for _ in range(300)]
    rows += [("c", base)]
    df = spark.createDataFrame(rows, "k string, ts timestamp").distinct().withColumn("chunk", day_chunk(F.col("ts")))
    got = {(r.k, r.ts): r.prev_ts for r in with_previous(df, ["k"], "chunk", "ts", ["ts"]).collect()}
    expected = {}
    for k in ("a", "b", "c"):
        times = sorted({t for kk, t in rows if kk == k})
        for i, t in enumerate(times):
            expected[(k, t)] = times[i - 1] if i else None
    assert got == expected


def test_fill_forward_carries_across_empty_chunks(spark):
    base = dt.datetime(2024, 1, 1, 12)
    rows = [("a", base, base), ("a", base + dt.timedelta(days=1), None), ("a", base + dt.timedelta(days=3), None),
            ("a", base + dt.timedelta(days=3, hours=1), base + dt.timedelta(days=3, hours=1)), ("b", base, None)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, start timestamp").withColumn("chunk", day_chunk(F.col("ts")))
    got = {(r.k, r.ts): r.run for r in fill_forward(df, ["k"], "chunk", "ts", "start", "run").collect()}
    assert got[("a", base + dt.timedelta(days=3))] == base
    assert got[("a", base + dt.timedelta(days=3, hours=1))] == base + dt.timedelta(days=3, hours=1)
    assert got[("b", base)] is None


def test_bracketed_median_is_exact(spark):
    from meteoflux.operators.median import exact_median

    rng = random.Random(5)
    rows = [("big", rng.random() * 1e6) for _ in range(5001)] + [("big", 42.0)] * 300
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 7.5), ("one", None)] + [(None, 3.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", accuracy=100).collect()}
    for key in ("big", "even", "one", None):
        vals = [v for k, v in rows if k == key and v is not None]
        assert abs(got[key] - float(np.median(vals))) < 1e-9, key


def test_time_and_attribute_filters(spark):
    from meteoflux.operators.filters import between, last, where

    rows = [(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 6, 30, 23, 59, 59)), (3, dt.datetime(2024, 7, 1)),
            (4, None), (5, dt.datetime(2023, 12, 31, 23, 0))]
    df = spark.createDataFrame([(i, ts, 20.0) for i, ts in rows], "id int, ts timestamp, temperature_c double")
    assert sorted(r.id for r in between(df, "2024-01-01 00:00:00", "2024-07-01 00:00:00").collect()) == [1, 2]
    assert sorted(r.id for r in last(df, "1 day", "2024-07-01 00:00:00").collect()) == [2]
    assert sorted(r.id for r in where(df, years=[2024]).collect()) == [1, 2, 3]
    assert sorted(r.id for r in where(df, seasons=["Inverno"]).collect()) == [1, 4, 5]
    assert sorted(r.id for r in where(df, seasons=["Inverno"], day_night=["unknown"]).collect()) == [4]
    assert sorted(r.id for r in where(df).collect()) == [1, 2, 3, 4, 5]
