"""Cloud API responses landed as ``(received_at, payload)`` text.

A successful call carries ``body.temperature`` and ``body.humidity`` as JSON
numbers; a home-hub template feed sends the same fields as strings.  Failed
calls carry only ``statusCode`` and ``message``.  The reading's time is the
arrival time, because the API supplies none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.functions.measures import measure_value, reject_reason

# Declared payload schema; measures are read as text so numbers and strings
# both survive and are validated the same way.
PAYLOAD_SCHEMA = (
    "statusCode STRING, message STRING, "
    "body STRING, _corrupt STRING"
)
BODY_SCHEMA = "temperature STRING, humidity STRING, _corrupt STRING"
JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}


# White space that JSON allows around a value.
JSON_SPACE = " \t\n\r"


def parse_json_object(text: Column, schema: str) -> Column:
    """Struct of ``text`` parsed with ``schema`` (which must hold ``_corrupt``)."""
    return F.from_json(text, schema, JSON_OPTIONS)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed as one JSON object (text after it is ignored)."""
    return (
        text.isNotNull()
        & parsed.isNotNull()
        & parsed.getField("_corrupt").isNull()
        & F.ltrim(text, F.lit(JSON_SPACE)).startswith("{")
    )


def normalize_api(responses: DataFrame, payload: str = "payload", received_at: str = "received_at") -> DataFrame:
    """Lift the two measures out of each payload and time them by arrival.

    Adds ``ts`` (arrival truncated to the second), ``temperature_c``,
    ``humidity_pct`` and ``reject_reason`` (``malformed_json``,
    ``missing_measure`` or ``invalid_measure``; NULL for a kept response).
    """
    staged = responses.withColumn("__p", parse_json_object(F.col(payload), PAYLOAD_SCHEMA))
    ok = is_json_object(F.col(payload), F.col("__p"))
    # the body is read apart, so that one which is not an object only lacks its measures
    body = F.col("__p.body")
    staged = staged.withColumn("__b", F.when(F.ltrim(body, F.lit(JSON_SPACE)).startswith("{"), parse_json_object(body, BODY_SCHEMA)))
    temperature_raw = F.col("__b.temperature")
    humidity_raw = F.col("__b.humidity")
    staged = staged.withColumns(
        {
            "ts": F.date_trunc("second", F.col(received_at)),
            "temperature_c": measure_value(temperature_raw),
            "humidity_pct": measure_value(humidity_raw),
        }
    )
    reason = reject_reason(ok, temperature_raw, humidity_raw, F.col("temperature_c"), F.col("humidity_pct"))
    return staged.withColumn("reject_reason", reason).drop("__p", "__b")


def payload_kind(payload: Column) -> Column:
    """Shape of a payload: unreadable, failed, numeric, string or other.

    Uses the VARIANT parser, which keeps each JSON value's type, to tell a
    numeric feed from a string template feed.
    """
    doc = F.try_parse_json(payload)
    doc_type = F.schema_of_variant(doc)
    temperature = F.try_variant_get(doc, "$.body.temperature", "variant")
    temp_type = F.schema_of_variant(temperature)
    return (
        F.when(payload.isNull() | doc.isNull() | ~doc_type.startswith("OBJECT"), F.lit("unreadable"))
        .when(temperature.isNull() | (temp_type == "VOID"), F.lit("failed"))
        .when(temp_type.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"), F.lit("numeric"))
        .when(temp_type == "STRING", F.lit("string"))
        .otherwise(F.lit("other"))
    )


LANDED_RESPONSE_SCHEMA = "response_id BIGINT, device_id STRING, received_at TIMESTAMP, payload STRING"


def read_payloads(
    spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read landed API responses (``received_at``, ``payload`` and ids), batch or as a file stream."""
    reader = (spark.readStream if streaming else spark.read).format(fmt).schema(LANDED_RESPONSE_SCHEMA)
    if max_files_per_trigger and streaming:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
