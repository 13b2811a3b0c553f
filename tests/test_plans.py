import pytest
from pyspark.sql import functions as F

from meteoflux.plans import archive, dashboard, fleet
from tests.oracle import assert_same, duck

ORACLES = [
    (dashboard.yearly_season_max, dashboard.YEARLY_SEASON_MAX_SQL),
    (dashboard.yearly_season_min, dashboard.YEARLY_SEASON_MIN_SQL),
    (dashboard.yearly_season_median, dashboard.YEARLY_SEASON_MEDIAN_SQL),
    (dashboard.current_conditions, dashboard.CURRENT_CONDITIONS_SQL),
    (dashboard.season_distribution, dashboard.SEASON_DISTRIBUTION_SQL),
    (dashboard.temperature_humidity_grid, dashboard.TEMPERATURE_HUMIDITY_GRID_SQL),
    (archive.diurnal_profile, archive.DIURNAL_PROFILE_SQL),
    (archive.monthly_year_over_year, archive.MONTHLY_YEAR_OVER_YEAR_SQL),
    (archive.site_season_extremes, archive.SITE_SEASON_EXTREMES_SQL),
    (archive.monthly_temperature_percentiles, archive.MONTHLY_TEMPERATURE_PERCENTILES_SQL),
    (archive.device_daily_summary, archive.DEVICE_DAILY_SUMMARY_SQL),
    (archive.replay_duplicate_report, archive.REPLAY_DUPLICATE_REPORT_SQL),
    (archive.late_readings, archive.LATE_READINGS_SQL),
    (archive.comfort_band_counts, archive.COMFORT_BAND_COUNTS_SQL),
    (archive.readings_between, archive.READINGS_BETWEEN_SQL),
    (archive.humidity_correlation, archive.HUMIDITY_CORRELATION_SQL),
    (archive.season_humidity_regression, archive.SEASON_HUMIDITY_REGRESSION_SQL),
    (fleet.fleet_current_conditions, fleet.FLEET_CURRENT_CONDITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_shares_sum_to_100(spark, data_dir):
    tables = f"{data_dir}/odd"
    share = dashboard.temperature_day_night_share(spark, tables)
    assert abs(share.agg(F.sum("pct")).first()[0] - 100) < 1e-9
    pct = dashboard.season_distribution_pct(spark, tables)
    sums = pct.groupBy("temp_bucket").agg(F.sum("pct").alias("s")).collect()
    assert all(abs(r.s - 100) < 1e-9 for r in sums)
    timed = spark.read.parquet(f"{tables}/readings_archive.parquet").filter("ts is not null").count()
    assert pct.agg(F.sum("n")).first()[0] == timed


def test_distinct_readings_keep_first_copy(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/odd"
    out = archive.distinct_readings(spark, tables, f"{scratch_dir}/distinct")
    con = duck(tables)
    ref = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT device_id, ts, temperature_c, humidity_pct, source FROM readings_archive)"
    ).fetchall()[0][0]
    assert out.count() == ref
    first = con.execute(
        "SELECT min(reading_id) FROM (SELECT *, row_number() OVER (PARTITION BY device_id, ts, temperature_c, humidity_pct, source "
        "ORDER BY ingested_at, reading_id) AS rk FROM readings_archive) WHERE rk = 1 GROUP BY device_id, ts, temperature_c, humidity_pct, source"
    ).fetchall()
    assert sorted(r.reading_id for r in out.select("reading_id").collect()) == sorted(r[0] for r in first)


def test_climate_trend_has_no_gaps(spark, data_dir):
    trend = dashboard.climate_trend(spark, f"{data_dir}/odd").collect()
    for label in {r.day_night for r in trend}:
        months = sorted(r.bucket for r in trend if r.day_night == label)
        steps = {(b.year * 12 + b.month) - (a.year * 12 + a.month) for a, b in zip(months, months[1:])}
        assert steps <= {1}


def test_snapshot_panels_equal_the_single_panels(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/odd"
    summary = {r.panel: r for r in dashboard.dashboard_snapshot(spark, tables, output_path=f"{scratch_dir}/snap").collect()}
    assert set(summary) == set(dashboard.PANELS)
    for name in dashboard.PANELS:
        single = getattr(dashboard, name)(spark, tables)
        written = spark.read.parquet(summary[name].path).select(*single.columns)
        assert sorted(written.collect(), key=repr) == sorted(single.collect(), key=repr), name
        assert summary[name].n_rows == single.count()


def test_anomaly_scores_match_pandas(spark, data_dir):
    import numpy as np

    from meteoflux.plans import anomalies

    got = anomalies.reading_anomaly_scores(spark, f"{data_dir}/odd").toPandas()
    raw = spark.read.parquet(f"{data_dir}/odd/readings_archive.parquet").filter("ts is not null").toPandas()
    raw["month"] = raw["ts"].dt.to_period("M")
    raw["hour"] = raw["ts"].dt.hour
    med = raw.groupby(["device_id", "month", "hour"])["temperature_c"].transform("median")
    mad = (raw["temperature_c"] - med).abs().groupby([raw["device_id"], raw["month"], raw["hour"]]).transform("median")
    expected = (raw["temperature_c"] - med).abs() / np.maximum(1.4826 * mad, 0.5)
    merged = got.set_index("reading_id")["score"].reindex(raw["reading_id"]).to_numpy()
    assert np.allclose(merged, expected.to_numpy(), atol=1e-9)
    assert set(got.loc[got["temperature_c"].isin([-40.0, 85.0]), "reason"]) <= {"glitch_value"}


@pytest.mark.parametrize("panel", ["yearly_season_median", "season_distribution_pct", "climate_trend",
                                   "temperature_day_night_share", "current_conditions", "temperature_humidity_grid"])
def test_panels_by_device_equal_one_device_alone(spark, data_dir, scratch_dir, panel):
    tables = f"{data_dir}/odd"
    device = "5E2D41F08A6B"
    # A folder holding only that device's readings, to run the pooled panel on.
    one = f"{scratch_dir}/one"
    spark.read.parquet(f"{tables}/readings_archive.parquet").filter(F.col("device_id") == device).write.parquet(
        f"{one}/readings_archive.parquet"
    )
    pooled = getattr(dashboard, panel)(spark, one)
    grouped = getattr(dashboard, panel)(spark, tables, by=["device_id"]).filter(F.col("device_id") == device)
    assert sorted(grouped.drop("device_id").collect(), key=repr) == sorted(pooled.collect(), key=repr)


def test_approximate_distinct_times_within_tolerance(spark, data_dir):
    from meteoflux.operators.enrich import with_labels

    tables = f"{data_dir}/sf0.01"
    got = archive.approx_distinct_timestamps(spark, tables)
    timed = spark.read.parquet(f"{tables}/readings_archive.parquet").filter("ts is not null").select("ts", "temperature_c")
    exact = with_labels(timed, day_night=False).groupBy("temp_bin", "season").agg(F.count_distinct("ts").alias("e"))
    rows = got.join(exact, ["temp_bin", "season"], "full").collect()
    for r in rows:
        limit = 1 if r.e < 50 else 0.02 * r.e
        assert abs(r.n_timestamps_approx - r.e) <= limit, r


def test_approximate_percentiles_within_rank_error(spark, data_dir):
    import bisect

    tables = f"{data_dir}/odd"
    got = {(r.device_id, r.month): r for r in archive.approx_monthly_percentiles(spark, tables).collect()}
    timed = spark.read.parquet(f"{tables}/readings_archive.parquet").filter("ts is not null")
    groups = timed.groupBy("device_id", F.date_trunc("month", "ts").alias("month")).agg(
        F.sort_array(F.collect_list("temperature_c")).alias("v")
    ).collect()
    assert len(groups) == len(got)
    for g in groups:
        values, row = g.v, got[(g.device_id, g.month)]
        n = len(values)
        for p in (5, 25, 50, 75, 95):
            x = row[f"p{p:02d}"]
            lo, hi = bisect.bisect_left(values, x), bisect.bisect_right(values, x)
            target = p / 100 * n
            assert x in values and lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)


def test_nearest_outdoor_pairs_equal_brute_force(spark, data_dir):
    import math

    from meteoflux.plans.insulation import nearest_outdoor

    devices = spark.read.parquet(f"{data_dir}/sf0.1/devices.parquet")
    got = {r.device_id: (r.outdoor_id, r.distance_km) for r in nearest_outdoor(devices, 80.0).collect()}
    rows = [r for r in devices.collect() if r.lat is not None and r.lon is not None]

    def km(a, b):
        p1, p2 = math.radians(a.lat), math.radians(b.lat)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b.lon - a.lon) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    expected = {}
    for d in rows:
        if d.model == "TH-Outdoor":
            continue
        best = min(((km(d, o), o.device_id) for o in rows if o.model == "TH-Outdoor"), default=None)
        if best and best[0] <= 80.0:
            expected[d.device_id] = (best[1], best[0])
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-6 for k in expected)


def test_approximate_medians_within_rank_error(spark, data_dir):
    import bisect

    tables = f"{data_dir}/odd"
    got = {(r.device_id, r.month): r for r in archive.approx_monthly_medians(spark, tables).collect()}
    timed = spark.read.parquet(f"{tables}/readings_archive.parquet").filter("ts is not null")
    groups = timed.groupBy("device_id", F.date_trunc("month", "ts").alias("month")).agg(
        F.sort_array(F.collect_list("temperature_c")).alias("t"), F.sort_array(F.collect_list("humidity_pct")).alias("h")
    ).collect()
    assert len(groups) == len(got)
    for g in groups:
        row = got[(g.device_id, g.month)]
        assert row.n == len(g.t)
        for values, x in ((g.t, row.median_temp), (g.h, row.median_humidity)):
            n, slack = len(values), max(1, 0.01 * len(values))
            lo, hi = bisect.bisect_left(values, x), bisect.bisect_right(values, x)
            assert x in values and lo - slack <= n / 2 <= hi + slack
