"""Export folders, merging without duplicates, as-of joins, day summaries and merged stream batches, on rows made up for the test."""

import bisect
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meteoflux.operators.asof import join_as_of
from meteoflux.plans import summaries
from meteoflux.plans.climate_pairs import pair_with_outdoor

T0 = dt.datetime(2024, 3, 30, 22, 30)
READINGS = "device_id string, ts timestamp, temperature_c double, humidity_pct double, source string"


def test_as_of_join_equals_a_search_in_sorted_rows(spark):
    rng = random.Random(6)
    time = lambda: T0 + dt.timedelta(seconds=rng.randrange(-9000, 9000))
    left = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, time(), time(), time()])) for i in range(400)]
    right = [(rng.choice(["a", "b", None]), rng.choice([None, time(), time()]), rng.randrange(3), rng.randrange(3)) for _ in range(150)]
    right += right[:40]
    want = {}
    for i, key, ts in left:
        series = sorted(r[1:] for r in right if r[0] == key and r[1] and key)
        at = bisect.bisect_right(series, (ts, 9, 9)) if ts else 0
        want[i] = series[at - 1] if at else None
    a, b = spark.createDataFrame(left, "i int, key string, ts timestamp"), spark.createDataFrame(right, "key string, ts timestamp, v int, w int")
    got = {r.i: r.last and tuple(r.last) for r in join_as_of(a, b, "key", "ts", ["v", "w"], "last").collect()}
    assert got == want
    assert {r.i: r.last and tuple(r.last) for r in join_as_of(a, b, "key", "ts", ["v", "w"], "last", chunk_micros=10**7).collect()} == want


def test_indoor_readings_take_the_nearest_outdoor_sensor(spark):
    devices = [("in", 40.0, 15.0, "TH-Meter"), ("far", 60.0, 15.0, "TH-Meter"), ("out", 40.1, 15.0, "TH-Outdoor"), ("out2", 40.2, 15.0, "TH-Outdoor"), ("lost", None, None, None)]
    s = dt.timedelta(seconds=1)
    readings = [(1, "in", T0, 20.0, 50.0), (2, "in", T0 - s, 20.0, 50.0), (3, "far", T0, 1.0, 1.0), (4, "in", None, 2.0, 2.0), (5, "out", T0 - s / 2, 5.0, 90.0),
                (6, "out", T0 - s / 2, 5.0, 91.0), (7, "out2", T0, 9.0, 9.0), (8, "unknown", T0, 3.0, 3.0), (9, "lost", T0, 4.0, 4.0)]
    got = pair_with_outdoor(
        spark.createDataFrame(readings, "reading_id long, device_id string, ts timestamp, temperature_c double, humidity_pct double"),
        spark.createDataFrame(devices, "device_id string, lat double, lon double, model string")).collect()
    assert {r.reading_id: r[5:] for r in got} == {1: (T0 - s / 2, 5.0, 91.0, 0.5), **{i: (None,) * 4 for i in (2, 3, 4, 9)}}


def test_day_summaries_answer_periods_and_change_by_day(spark, scratch_dir):
    rng = random.Random(8)
    day = lambda n: dt.datetime(2024, 5, 1) + dt.timedelta(days=n)
    rows = [("a", day(n) + dt.timedelta(seconds=i // 2), round(rng.gauss(n, 3), 1), float(i % 50), "api") for n in range(40) for i in range(300)]
    rows += [("a", None, 99.0, 99.0, "api"), ("b", day(39), 5.0, 6.0, "api")]
    df = spark.createDataFrame(rows, READINGS)
    path = f"{scratch_dir}/days"
    summaries.store_day_summaries(df.filter(F.col("ts") < day(39)), path)
    summaries.store_day_summaries(df.filter((F.col("ts") >= day(38)) | F.col("ts").isNull()), path)  # one day is stored anew
    got = {(r.device_id, r.period_days): r for r in summaries.period_percentiles(spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(path)).collect()}
    assert set(got) == {(d, p) for d in "ab" for p in summaries.PERIOD_DAYS}
    for p in (7, 30, 90):
        held = sorted(r[2] for r in rows if r[0] == "a" and r[1] and r[1] >= day(40 - p))
        row = got["a", p]
        assert row.n == len(held) and abs(row.n_timestamps - len(held) / 2) <= 0.05 * len(held) / 2
        for q in summaries.PERCENTILES:
            value = row[f"temp_p{q:02d}"]
            low, high = bisect.bisect_left(held, value) + 1, bisect.bisect_right(held, value)
            assert low <= high and low - 0.02 * len(held) <= q / 100 * len(held) <= high + 0.02 * len(held)
    assert got["b", 7][2:] == (1, 1, 5.0, 5.0, 5.0, 6.0, 6.0, 6.0)
