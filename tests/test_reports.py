"""Reports against the same rules stated in plain Python, on stored tables and on readings invented for the test."""

import datetime as dt
import json
import math
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from meteoflux.plans import archive, dashboard, exports, fleet
from meteoflux.plans.buckets import auto_buckets_of

NOON, MIDNIGHT = 11, 23  # hours in UTC that are day and night at 15 degrees east all year


def stored(data_dir, table, *columns):
    return pq.read_table(f"{data_dir}/odd/{table}.parquet", columns=list(columns)).to_pylist()


def naive(t):
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def test_index_layout(spark, data_dir):
    def row(r):
        t = naive(r["ts"])
        bin_ = None if r["temperature_c"] is None else math.floor(r["temperature_c"])
        return (r["reading_id"], t and t.strftime("%Y-%m-%d %H:%M:%S"), bin_, *((t.month, t.day, t.year) if t else (None,) * 3))

    want = Counter(map(row, stored(data_dir, "readings_archive", "reading_id", "ts", "temperature_c")))
    got = exports.index_export(spark, f"{data_dir}/odd")
    assert dict(got.dtypes)["Temperature_Celsius"] == "float"
    assert Counter((r.reading_id, r.Timestamp, r.temp_bin, r.month, r.day, r.year) for r in got.collect()) == want


def test_automatic_buckets(spark):
    start = dt.datetime(2024, 5, 1)
    rows = [(start, 0.0, 0.0, 0), (start + dt.timedelta(days=3), 50.0, 100.0, 50)]
    got = auto_buckets_of(spark.createDataFrame(rows, "ts timestamp, temperature_c double, humidity_pct double, temp_bin long")).collect()
    assert {r.field: r.choice for r in got} == {"ts": "1 hour", "temperature_c": "0.5", "humidity_pct": "1", "temp_bin": "1"}


@pytest.fixture
def invented(spark, scratch_dir):
    """A folder of tables with a few readings by day and by night; device c is not registered."""
    at = lambda month, day, hour: dt.datetime(2024, month, day, hour)
    rows = [("a", at(1, 5, NOON), 10.5), ("a", at(1, 6, NOON), 12.5), ("a", at(1, 6, NOON), 14.5), ("a", at(1, 5, MIDNIGHT), 3.0),
            ("a", at(3, 5, NOON), 20.5), ("b", at(3, 7, NOON), 22.5), ("c", at(3, 7, MIDNIGHT), 3.5), ("a", None, 99.0)]
    readings = [(i, d, t, x, 2 * x, "live", t) for i, (d, t, x) in enumerate(rows)]
    spark.createDataFrame(readings, archive.ARCHIVE_SCHEMA).write.parquet(f"{scratch_dir}/readings_archive.parquet")
    sites = [("a", "x", "TH-Indoor", 37.5, 15.0), ("b", "y", "TH-Indoor", 37.5, 15.0)]
    spark.createDataFrame(sites, "device_id string, site_name string, model string, lat double, lon double").write.parquet(f"{scratch_dir}/devices.parquet")
    return scratch_dir


def test_panels_by_day_and_night(spark, invented):
    january, february, march = (dt.datetime(2024, m, 1) for m in (1, 2, 3))
    bins = {(r.bucket, r.day_night): r.median_temp_bin for r in dashboard.day_night_temperature(spark, invented).collect()}
    assert bins == {(january, "giorno"): 12, (january, "notte"): 3, (march, "giorno"): 21, (march, "notte"): 3}
    # readings at one time count once: in all 7 bins and labels with one time each, but for two nights at 3 degrees
    share = {(r.temp_bucket, r.day_night): r.pct for r in dashboard.temperature_day_night_share(spark, invented).collect()}
    want = {(b, "giorno"): 1 for b in (10, 12, 14, 20, 22)} | {(3, "notte"): 2}
    assert share == pytest.approx({k: 100 * n / 7 for k, n in want.items()})
    trend = {(r.bucket, r.day_night): (r.median_temp, r.median_humidity, r.is_filled) for r in dashboard.climate_trend(spark, invented).collect()}
    known = {(january, "giorno"): 12.5, (march, "giorno"): 21.5, (january, "notte"): 3.0, (march, "notte"): 3.5}
    assert trend.keys() == known.keys() | {(february, "giorno"), (february, "notte")}
    assert all(trend[k] == (t, 2 * t, False) for k, t in known.items())
    for label in ("giorno", "notte"):  # February begins 31 of the 60 days after January does
        a, b = known[january, label], known[march, label]
        between = a + (b - a) * 31 / 60
        assert trend[february, label] == (pytest.approx(between), pytest.approx(2 * between), True)


def test_day_and_night_spread_needs_both(spark, invented):
    assert [(r.device_id, r.month, r.spread) for r in fleet.day_night_spread(spark, invented).collect()] == [("a", dt.datetime(2024, 1, 1), 9.5)]
