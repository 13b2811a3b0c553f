"""Session settings and output locations shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: calendar parts, date parsing and time buckets are
# defined in UTC, and timestamps are written with usable parquet statistics so
# that time-range filters prune row groups.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # a JSON object with a repeated field is still one object
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs assume and return the session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for outputs written without an explicit path.

    This is the folder named by ``spark.checkpoint.dir`` when the session sets
    one.  A local session may go without and uses its warehouse folder; on a
    cluster that could be a folder of one machine, so the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/meteoflux/{name}/{uuid.uuid4().hex}"


def materialize(spark: SparkSession, df, name: str):
    """Compute ``df`` once and return a frame that reads the stored result.

    Used where a derived table is read by several passes: the lineage is cut
    with a reliable checkpoint in ``spark.checkpoint.dir`` when the session has
    one, else the rows are written as a table in the shared folder.  Either
    survives the loss of executors, unlike a cache.
    """
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
