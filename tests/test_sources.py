import datetime as dt
import json

from pyspark.sql import functions as F

from meteoflux.sources.api import normalize_api, payload_kind

BOM = "﻿"


def test_api_payloads(spark):
    # Payloads made up for the test, one per feed shape.
    payloads = [
        '{"statusCode":100,"message":"success","body":{"temperature":26.1,"humidity":52}}',
        '{"body":{"temperature":"26.1","humidity":"52"}}',
        '{"message":"limit exceeded"}',
        '{"body":{"temperature":"unavailable","humidity":"unavailable"}}',
        '{"statusCode":190,"message":"device offline","body":{}}',
        "{'body':{'temperature':26.1,'humidity':52}}",
        "<html>error</html>",
        None,
        "null",
        '{"body":{"temperature":true,"humidity":52}}',
    ]
    t = dt.datetime(2024, 10, 1, 12, 0, 0, 500000)
    df = spark.createDataFrame([(i, t, p) for i, p in enumerate(payloads)], "response_id bigint, received_at timestamp, payload string")
    rows = {r.response_id: r for r in normalize_api(df).withColumn("kind", payload_kind(F.col("payload"))).collect()}
    assert [rows[i].reject_reason for i in range(len(payloads))] == [
        None, None, "missing_measure", "invalid_measure", "missing_measure",
        "malformed_json", "malformed_json", "malformed_json", "malformed_json", "invalid_measure"]
    assert [rows[i].kind for i in range(len(payloads))] == [
        "numeric", "string", "failed", "string", "failed", "unreadable", "unreadable", "unreadable", "unreadable", "other"]
    assert rows[0].ts == dt.datetime(2024, 10, 1, 12, 0, 0) and rows[0].temperature_c == 26.1
