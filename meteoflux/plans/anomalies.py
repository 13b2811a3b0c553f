"""Scoring stored readings for how unusual they are, to flag sensor faults.

Each reading is compared with a robust baseline of its own device at the same
hour of day within the same UTC month: the median temperature of that group
and its median absolute deviation (MAD).  The score is the robust z-score
``|t - median| / max(1.4826 * MAD, MIN_SPREAD)``; the floor keeps a perfectly
steady group from turning a 0.1-degree step into an alarm.

Both statistics come from the group's histogram of distinct values (measures
are stored at 0.1 resolution, so it is small) using ``percentile`` with
frequencies; the full table is joined once, to one row of statistics per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.sources.tables import read_archive

# Scale factor making the MAD a consistent estimate of a normal standard deviation.
MAD_TO_SIGMA = 1.4826
# Smallest spread used in the score, degrees Celsius.
MIN_SPREAD = 0.5
# Robust z-score above which a reading is flagged.
OUTLIER_SCORE = 6.0
# Error values some sensors emit instead of a reading (power-on and lower limit codes).
GLITCH_VALUES = (-40.0, 85.0)

KEYS = ("device_id", "month", "hour_of_day")


def baselines(readings: DataFrame) -> DataFrame:
    """Median and MAD of temperature per (device, month, hour of day)."""
    keyed = readings.select(
        "device_id",
        F.date_trunc("month", "ts").alias("month"),
        F.hour("ts").alias("hour_of_day"),
        "temperature_c",
    )
    histogram = keyed.groupBy(*KEYS, "temperature_c").agg(F.count("*").alias("c"))
    medians = histogram.groupBy(*KEYS).agg(
        F.percentile("temperature_c", 0.5, F.col("c")).alias("baseline_temp"), F.sum("c").alias("n_group")
    )
    deviations = histogram.join(medians, list(KEYS)).withColumn(
        "dev", F.abs(F.col("temperature_c") - F.col("baseline_temp"))
    )
    mad = deviations.groupBy(*KEYS).agg(F.percentile("dev", 0.5, F.col("c")).alias("mad"))
    return medians.join(mad, list(KEYS))


def score_readings(readings: DataFrame) -> DataFrame:
    stats = baselines(readings)
    keyed = readings.withColumns({"month": F.date_trunc("month", "ts"), "hour_of_day": F.hour("ts")})
    joined = keyed.join(stats, list(KEYS), "left")
    spread = F.greatest(F.lit(MAD_TO_SIGMA) * F.col("mad"), F.lit(MIN_SPREAD))
    score = F.abs(F.col("temperature_c") - F.col("baseline_temp")) / spread
    reason = (
        F.when(F.col("temperature_c").isin(*GLITCH_VALUES), F.lit("glitch_value"))
        .when((F.col("humidity_pct") < 0) | (F.col("humidity_pct") > 100), F.lit("humidity_out_of_range"))
        .when(score > OUTLIER_SCORE, F.lit("temperature_outlier"))
    )
    return joined.select(
        "reading_id", "device_id", "ts", "temperature_c", "humidity_pct", "baseline_temp",
        spread.alias("spread_temp"), score.alias("score"), reason.isNotNull().alias("is_anomaly"),
        reason.alias("reason"),
    )


def reading_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timed reading with its baseline, robust z-score and anomaly flag."""
    readings = read_archive(spark, tables_dir).filter(F.col("ts").isNotNull()).select(
        "reading_id", "device_id", "ts", "temperature_c", "humidity_pct"
    )
    return score_readings(readings)
