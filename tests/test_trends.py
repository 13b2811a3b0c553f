"""Ranked devices, local days, automatic intervals and panels by day against plain Python or the batch panels."""

import collections
import datetime as dt
import statistics
import zoneinfo

import pytest
from pyspark.sql import functions as F

from meteoflux.plans import archive, dashboard, fleet
from meteoflux.plans.buckets import TIME_LADDER
from meteoflux.streaming.dashboard import day_summaries, panels_of_days

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def readings(spark, tables):
    return [r for r in spark.read.parquet(f"{tables}/readings_archive.parquet").collect() if r.ts]


def rounded(rows):
    return sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in rows), key=repr)


def middle(rows, column):
    return float(statistics.median(getattr(r, column) for r in rows))


def test_most_humid_devices_and_the_rest_together(spark, tables, readings):
    months = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in readings:
        months[r.ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)][r.device_id].append(r)
    want = []
    for month, devices in months.items():
        order = sorted(devices, key=lambda d: (-middle(devices[d], "humidity_pct"), d))
        groups = [(d, devices[d]) for d in order[:2]] + [(None, [r for d in order[2:] for r in devices[d]])]
        want += [(month, i + 1, d, len(g), len({r.ts for r in g}), middle(g, "humidity_pct"), middle(g, "temperature_c")) for i, (d, g) in enumerate(groups) if g]
    assert rounded(archive.most_humid_devices(spark, tables, top=2).collect()) == rounded(want)


def test_local_days_across_clock_changes(spark, tables, readings):
    zones = {}
    for r in spark.read.parquet(f"{tables}/devices.parquet").collect():
        zones[r.device_id] = zoneinfo.ZoneInfo(r.tz) if r.tz in zoneinfo.available_timezones() else zoneinfo.ZoneInfo("Europe/Rome")
    series = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in readings:
        series[r.device_id][r.ts.replace(tzinfo=UTC).astimezone(zones.get(r.device_id, zoneinfo.ZoneInfo("Europe/Rome"))).date()].append(r)
    want = []
    for device, days in series.items():
        begin = lambda day: dt.datetime.combine(day, dt.time(), zones.get(device, zoneinfo.ZoneInfo("Europe/Rome"))).astimezone(UTC)
        known = sorted(days)
        for before, after in zip(known, [*known[1:], None]):
            day = before
            while day == before or after and day < after:
                hours = (begin(day + dt.timedelta(days=1)) - begin(day)).total_seconds() / 3600
                values = [middle(days[before], c) for c in ("temperature_c", "humidity_pct")]
                if day != before:
                    part = (begin(day) - begin(before)) / (begin(after) - begin(before))
                    values = [v + part * (middle(days[after], c) - v) for v, c in zip(values, ("temperature_c", "humidity_pct"))]
                want.append((device, day, begin(day).replace(tzinfo=None), hours, len(days[day]) if day == before else 0, *values, day != before))
                day += dt.timedelta(days=1)
    got = fleet.local_day_trend(spark, tables).collect()
    assert rounded(got) == rounded(want)
    assert {r.day_hours for r in got} == {23.0, 24.0, 25.0} and any(r.is_filled for r in got)


def test_automatic_intervals_equal_the_same_interval_given(spark, tables, readings):
    now = max(r.ts for r in readings)
    got = collections.defaultdict(list)
    for r in dashboard.time_range_trends(spark, tables, hours=(16, 720, 26280)).collect():
        got[r.range_hours].append(tuple(r)[1:])
    timed = dashboard.timed_readings(spark, tables)
    for hours, rows in got.items():
        recent = timed.filter(F.col("ts") > F.lit(now - dt.timedelta(hours=hours)))
        stamps = [r.ts for r in readings if r.ts > now - dt.timedelta(hours=hours)]
        seconds = [(t - dt.datetime(1970, 1, 1)).total_seconds() for t in (min(stamps), max(stamps))]
        fixed = [(name, n or {"day": 86400, "week": 604800}.get(name)) for name, n in TIME_LADDER]
        # weeks begin on Monday, four days after the epoch's Thursday
        shift = lambda name: 259200 if name == "week" else 0
        interval = next((name for name, n in fixed if n and (seconds[1] + shift(name)) // n - (seconds[0] + shift(name)) // n < 100), "month")
        assert rounded(rows) == rounded(dashboard.climate_trend_series(recent, interval).collect()), (hours, interval)
        assert rounded(dashboard.climate_trend_series(recent, "auto").collect()) == rounded(rows)
    assert len(got) == 3


def test_panels_from_day_summaries_equal_the_batch_panels(spark, tables):
    timed = dashboard.timed_readings(spark, tables)
    panels = panels_of_days(day_summaries(timed.unionAll(timed.limit(50))))
    both = timed.unionAll(timed.limit(50))
    for name, panel in dashboard.PANELS.items():
        want = panel(both, "month")
        assert rounded(panels[name].select(*want.columns).collect()) == rounded(want.collect()), name
    with pytest.raises(ValueError):
        panels_of_days(day_summaries(timed), "1 hour")


def test_each_second_has_one_day_night_label(spark):
    half = dt.datetime(2024, 6, 1, 12, 0, 0, 500_000)
    rows = spark.createDataFrame([(half, 20.1, 50.0), (half.replace(microsecond=0), 20.2, 50.0), (half.replace(second=1), 20.3, 50.0)], "ts timestamp, temperature_c double, humidity_pct double")
    assert [r.n_timestamps for r in dashboard.temperature_day_night_share_of(rows).collect()] == [2]
