"""The Spark parsers against plain-Python implementations of the same rules."""

import csv
import datetime as dt
import json
import math
import re
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ROME = ZoneInfo("Europe/Rome")


def valid_number(raw):
    """Python statement of the measure rule: JSON number or plain decimal text, |x| < 1e9."""
    if raw is None or isinstance(raw, bool):
        return None
    if isinstance(raw, (int, float)):
        text = repr(raw) if isinstance(raw, float) else str(raw)
    elif isinstance(raw, str):
        text = raw.strip(" \t\n\x0b\x0c\r")
    else:
        return None
    if not DECIMAL.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) and abs(value) < 1e9 else None


def reason_of(t_raw, h_raw):
    if t_raw is None or h_raw is None:
        return "missing_measure"
    if valid_number(t_raw) is None or valid_number(h_raw) is None:
        return "invalid_measure"
    return None


def rome_minute(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", text):
        return None
    try:
        local = dt.datetime.strptime(text, "%Y-%m-%d %H:%M")
    except ValueError:
        return None
    # fold=0: the first occurrence of a repeated hour; a skipped hour keeps the
    # offset before the change, i.e. the wall clock moves forward by the gap.
    return local.replace(tzinfo=ROME, fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)


def classify_message(value: bytes):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed_json"
    try:
        doc, _ = json.JSONDecoder().raw_decode(text.lstrip())
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    return reason_of(doc.get("Temperature_Celsius"), doc.get("Relative_Humidity"))


def classify_payload(payload):
    if payload is None:
        return "malformed_json"
    try:
        doc, _ = json.JSONDecoder().raw_decode(payload.lstrip())
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    body = doc.get("body")
    body = body if isinstance(body, dict) else {}
    return reason_of(body.get("temperature"), body.get("humidity"))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_api_payloads_classify_like_python(spark, data_dir, folder):
    from meteoflux.sources.api import normalize_api

    path = f"{data_dir}/{folder}/api_responses.parquet"
    rows = pq.read_table(path, columns=["response_id", "payload"]).to_pylist()
    expected = {r["response_id"]: classify_payload(r["payload"]) for r in rows}
    got = {r.response_id: r.reject_reason for r in normalize_api(spark.read.parquet(path)).select("response_id", "reject_reason").collect()}
    wrong = [(k, got[k], expected[k]) for k in expected if got[k] != expected[k]]
    assert not wrong, wrong[:5]


ISO = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?Z?")


def iso_second(text):
    m = ISO.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    try:
        return dt.datetime.strptime(f"{m.group(1)} {m.group(2)}:{m.group(4) or '00'}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
