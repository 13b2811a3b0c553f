"""Rules that hold at the edges: open time bounds, unusual JSON, series without a key, places near longitude 180."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meteoflux.operators.buckets import interval_literal, time_bucket
from meteoflux.operators.fill import fill_linear
from meteoflux.operators.filters import between, last
from meteoflux.plans.archive import readings_between
from meteoflux.plans.insulation import insulation_score, nearest_outdoor
from meteoflux.streaming.state import hourly_by_key, latest_by_key


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_a_missing_bound_is_open(spark, tables):
    stored = [r.ts for r in spark.read.parquet(f"{tables}/readings_archive.parquet").select("ts").collect() if r.ts]
    cut = sorted(stored)[len(stored) // 3]
    assert readings_between(spark, tables, start=str(cut)).count() == sum(t >= cut for t in stored)
    assert readings_between(spark, tables, end=str(cut)).count() == sum(t < cut for t in stored)


def test_fill_handles_a_missing_key_and_quarters(spark):
    hours = [(None, dt.datetime(2024, 1, 1, 0), 10.0), (None, dt.datetime(2024, 1, 1, 2), 20.0)]
    df = spark.createDataFrame(hours, "k string, bucket timestamp, v double")
    got = sorted((r.bucket.hour, r.v, r.is_filled) for r in fill_linear(df, ["k"], "bucket", ["v"], "1 hour").collect())
    assert got == [(0, 10.0, False), (1, 15.0, True), (2, 20.0, False)]
    days = spark.createDataFrame([("a", dt.datetime(2023, 2, 3), 1.0), ("a", dt.datetime(2023, 8, 3), 3.0)], "k string, ts timestamp, v double")
    quarters = fill_linear(days.withColumn("bucket", time_bucket(F.col("ts"), "quarter")).drop("ts"), ["k"], "bucket", ["v"], interval_literal("quarter"))
    assert [(r.bucket.month, r.is_filled) for r in quarters.orderBy("bucket").collect()] == [(1, False), (4, True), (7, False)]


def test_fill_reads_its_input_once(spark, tables):
    hourly = spark.read.parquet(f"{tables}/readings_archive.parquet").groupBy("device_id", F.date_trunc("hour", "ts").alias("h")).agg(F.max("humidity_pct").alias("v"))
    plan = fill_linear(hourly, ["device_id"], "h", ["v"], "1 hour")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_neighbours_across_longitude_180(spark):
    devices = spark.createDataFrame([("in", -17.0, 179.95, "TH-Indoor"), ("out", -17.0, -179.9, "TH-Outdoor")], "device_id string, lat double, lon double, model string")
    pair = nearest_outdoor(devices, 50.0).first()
    assert (pair.device_id, pair.outdoor_id) == ("in", "out") and 10 < pair.distance_km < 20


def test_every_indoor_device_has_an_insulation_row(spark, tables):
    devices = {r.device_id for r in spark.read.parquet(f"{tables}/devices.parquet").collect() if r.model != "TH-Outdoor"}
    rows = insulation_score(spark, tables).collect()
    assert sorted(r.device_id for r in rows) == sorted(devices)
    assert all((r.insulation_score is None) == (r.unscored is not None) for r in rows)


def test_stateful_streams_parse_each_message_once(spark, tables):
    messages = spark.read.parquet(f"{tables}/sensor_messages.parquet")
    for job in (latest_by_key, hourly_by_key):
        plan = job(messages)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1, job.__name__
