"""Compare Spark results with DuckDB reference SQL over the same landed tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("readings_archive", "devices", "history_lines", "api_responses", "sensor_messages")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(values):
    out = [tuple(_norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def assert_same(spark_df, con, sql):
    ours = rows(spark_df.collect())
    ref = rows(con.execute(sql).fetchall())
    assert len(ours) == len(ref)
    assert ours == ref
