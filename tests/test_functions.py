import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meteoflux.functions.bands import gauge_band
from meteoflux.functions.calendar import season, temp_bin
from meteoflux.functions.measures import measure_problem, measure_value
from meteoflux.functions.solar import add_day_night, sun_events
from meteoflux.functions.timeparse import iso_instant, local_minute_to_utc


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_measure_values(spark):
    texts = ["21.5", " 21.5 ", "2.15e1", "+3", "-0.1", "21.", ".5", "55\r", "150"]
    assert one_col(spark, texts, "string", measure_value) == [21.5, 21.5, 21.5, 3.0, -0.1, 21.0, 0.5, 55.0, 150.0]


def test_invalid_measures(spark):
    texts = ["", "unavailable", "21,5", "21f", "[1]", "true", "nan", "inf", "1_0", "1e300", "1e9", "0x1p3", "NaN"]
    assert one_col(spark, texts, "string", measure_value) == [None] * len(texts)
    assert one_col(spark, [None, "x", "1"], "string", measure_problem) == ["missing_measure", "invalid_measure", None]


def test_local_minutes_to_utc(spark):
    texts = ["2024-07-01 12:00", "2024-01-01 00:30", "2024-03-31 02:30", "2024-10-27 02:30",
             "2024-02-30 10:00", "2024-01-01 00:30:15", "2024-7-1 9:05", " 2024-07-01 12:00"]
    got = one_col(spark, texts, "string", local_minute_to_utc)
    assert got[:4] == [dt.datetime(2024, 7, 1, 10, 0), dt.datetime(2023, 12, 31, 23, 30),
                       dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 0, 30)]
    assert got[4:] == [None] * 4


def test_iso_instants(spark):
    texts = ["2024-07-01T10:00:00.000Z", "2024-09-10T17:20:05.987Z", "2024-10-01 10:00:00", "2024-10-01T10:00",
             "12:30", "2024-02-30T10:00:00Z", "soon", None]
    got = one_col(spark, texts, "string", iso_instant)
    assert got == [dt.datetime(2024, 7, 1, 10), dt.datetime(2024, 9, 10, 17, 20, 5), dt.datetime(2024, 10, 1, 10),
                   dt.datetime(2024, 10, 1, 10), None, None, None, None]
    exact = one_col(spark, ["2024-09-10T17:20:05.987Z"], "string", lambda c: iso_instant(c, truncate_to_second=False))
    assert exact == [dt.datetime(2024, 9, 10, 17, 20, 5, 987000)]


def test_seasons(spark):
    days = [dt.datetime(2024, m, d, 12) for m, d in
            [(3, 21), (6, 20), (6, 21), (9, 20), (9, 21), (12, 20), (12, 21), (2, 29), (3, 20)]] + [None]
    assert one_col(spark, days, "timestamp", season) == [
        "Primavera", "Primavera", "Estate", "Estate", "Autunno", "Autunno", "Inverno", "Inverno", "Inverno", "Inverno"]


def test_temperature_bins(spark):
    assert one_col(spark, [-0.1, 0.0, 23.9], "double", temp_bin) == [-1, 0, 23]
    assert one_col(spark, [-0.1, 23.9, 25.0], "double", lambda c: temp_bin(c, 5)) == [-5, 20, 25]
    with pytest.raises(ValueError):
        temp_bin(F.col("v"), 0)


def test_gauge_bands(spark):
    assert one_col(spark, [10.0, 52.0, -1.0, 37.0, 100.0, 0.0, 34.9], "double", gauge_band) == [
        "10-20", "40-100", None, None, None, "0-10", "30-35"]


def sun_table(spark, lat, lon, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date").withColumn("n", F.unix_date("d"))
    return [(r.sunrise, r.sunset) for r in sun_events(df, "n", lat, lon).orderBy("d").collect()]


def test_sun_regression_values_default_site(spark):
    dates = [dt.date(2024, 3, 20), dt.date(2024, 6, 21), dt.date(2024, 9, 10), dt.date(2024, 12, 21)]
    expected = [("05:02:22", "17:11:34"), ("03:38:58", "18:24:12"), ("04:37:58", "17:15:04"), ("06:10:53", "15:45:04")]
    got = sun_table(spark, 37.5079, 15.0830, dates)
    assert [(a.strftime("%H:%M:%S"), b.strftime("%H:%M:%S")) for a, b in got] == expected


def test_sun_crosses_utc_date_in_tokyo_and_polar_day(spark):
    (rise, set_), = sun_table(spark, 35.68, 139.69, [dt.date(2024, 6, 21)])
    assert rise == dt.datetime(2024, 6, 20, 19, 25, 49) and set_ == dt.datetime(2024, 6, 21, 10, 0, 21)
    assert sun_table(spark, 80.0, 15.0, [dt.date(2024, 6, 21)]) == [(None, None)]


def solar_altitude(when: dt.datetime, lat: float, lon: float) -> float:
    """Independent check: sun altitude from sidereal time and right ascension.

    This is the Astronomical Almanac's low-precision algorithm, accurate to about
    0.01 degree, and shares no step with the equation-of-time formulation.
    """
    n = (when - dt.datetime(2000, 1, 1, 12)).total_seconds() / 86400.0
    mean_lon = (280.460 + 0.9856474 * n) % 360
    anomaly = math.radians((357.528 + 0.9856003 * n) % 360)
    ecl_lon = math.radians(mean_lon + 1.915 * math.sin(anomaly) + 0.020 * math.sin(2 * anomaly))
    obliquity = math.radians(23.439 - 0.0000004 * n)
    ra = math.atan2(math.cos(obliquity) * math.sin(ecl_lon), math.cos(ecl_lon))
    dec = math.asin(math.sin(obliquity) * math.sin(ecl_lon))
    gmst_hours = (18.697374558 + 24.06570982441908 * n) % 24
    hour_angle = math.radians(gmst_hours * 15 + lon) - ra
    phi = math.radians(lat)
    sin_alt = math.sin(dec) * math.sin(phi) + math.cos(dec) * math.cos(phi) * math.cos(hour_angle)
    return math.degrees(math.asin(sin_alt))


def crossing(near: dt.datetime, lat: float, lon: float, rising: bool) -> dt.datetime:
    """Bisect for the -0.833 degree crossing within 20 minutes of ``near``."""
    lo, hi = near - dt.timedelta(minutes=20), near + dt.timedelta(minutes=20)
    for _ in range(40):
        mid = lo + (hi - lo) / 2
        above = solar_altitude(mid, lat, lon) > -0.833
        if above == rising:
            hi = mid
        else:
            lo = mid
    return lo


@pytest.mark.parametrize("lat,lon", [(37.5079, 15.0830), (59.9, 10.7), (-33.87, 151.21), (40.71, -74.0)])
def test_sunrise_matches_independent_altitude(spark, lat, lon):
    dates = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(0, 366, 29)]
    tolerance_s = 60 if abs(lat) <= 50 else 120
    for rise, set_ in sun_table(spark, lat, lon, dates):
        for event, rising in ((rise, True), (set_, False)):
            assert abs((crossing(event, lat, lon, rising) - event).total_seconds()) <= tolerance_s


def test_day_night_labels_inclusive(spark):
    rows = [(dt.datetime(2024, 3, 20, 5, 2, 22),), (dt.datetime(2024, 3, 20, 5, 2, 21),),
            (dt.datetime(2024, 3, 20, 17, 11, 34),), (dt.datetime(2024, 3, 20, 17, 11, 35),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp")
    assert [r.day_night for r in add_day_night(df).collect()] == ["giorno", "notte", "giorno", "notte", "unknown"]


def _label_conflicts(rows, lat_of, lon_of, margin_deg=0.6):
    """Rows whose label contradicts the independent altitude well away from the horizon."""
    bad = []
    for r in rows:
        lat, lon = lat_of(r), lon_of(r)
        if r.ts is None or lat is None or lon is None or r.day_night == "unknown":
            continue
        altitude = solar_altitude(r.ts, lat, lon)
        if altitude > -0.833 + margin_deg and r.day_night != "giorno":
            bad.append((r, altitude))
        if altitude < -0.833 - margin_deg and r.day_night != "notte":
            bad.append((r, altitude))
    return bad


def test_archive_labels_agree_with_independent_sun_position(spark, data_dir):
    from meteoflux.plans import archive

    rows = archive.archive_enrich(spark, f"{data_dir}/sf0.01").select("ts", "day_night").collect()
    assert not _label_conflicts(rows, lambda r: 37.5079, lambda r: 15.0830)


def test_site_labels_agree_with_independent_sun_position(spark, data_dir):
    from meteoflux.plans import fleet

    tables = f"{data_dir}/sf0.01"
    sites = {r.device_id: (r.lat, r.lon) for r in spark.read.parquet(f"{tables}/devices.parquet").collect()}
    rows = fleet.site_day_night_enrich(spark, tables).collect()
    # Away from the polar circles every labelled row must agree with the altitude.
    low = [r for r in rows if r.device_id in sites and sites[r.device_id][0] is not None and abs(sites[r.device_id][0]) < 60]
    assert low
    assert not _label_conflicts(low, lambda r: sites[r.device_id][0], lambda r: sites[r.device_id][1])
    unknown = [r for r in rows if r.ts is not None and (r.device_id not in sites or sites[r.device_id][0] is None)]
    assert all(r.day_night == "unknown" for r in unknown)


def test_site_table_lookup_equals_the_equations(spark):
    from meteoflux.functions.solar import add_day_night_at_site

    import random

    rng = random.Random(2)
    # Times across the table's span, plus two that lie outside it.
    stamps = [dt.datetime(1950, 1, 1) + dt.timedelta(seconds=rng.randrange(0, 150 * 365 * 86400)) for _ in range(3000)]
    stamps += [None, dt.datetime(1850, 6, 21, 12), dt.datetime(2250, 12, 21, 3)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "i int, ts timestamp")
    direct = {r.i: r.day_night for r in add_day_night(df).collect()}
    looked_up = {r.i: r.day_night for r in add_day_night_at_site(df).collect()}
    assert looked_up == direct
    assert looked_up[len(stamps) - 2] == "giorno" and looked_up[len(stamps) - 1] == "notte"
