"""Bottom detection: which readings of a series were taken on the sea floor.

Features per reading: temperature, step from the previous reading, and the
difference to the matched air temperature.  They add up to an
out-of-water score (high means out), which is smoothed against time per
series; readings whose smoothed score stays below 1 are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import previous_within

# Score: start value, then cumulative additions for temperatures above
# 18, 20, 22, 24 and 26 degrees, for a step above the step threshold, and
# for water warmer than the mean matched air.
BASE_SCORE = 0.1
TEMP_STEPS = ((18.0, 1.0), (20.0, 2.0), (22.0, 3.0), (24.0, 3.0), (26.0, 3.0))
STEP_THRESHOLD = 0.25
STEP_SCORE = 5.0
ANOMALY_SCORE = 5.0
BOTTOM_LIMIT = 1.0


def step_change(readings: DataFrame, key: str = "t_uid",
                order=("t_date", "export_path", "line_no")) -> DataFrame:
    """Absolute temperature change from the previous reading; 0 on the first."""
    p = previous_within(readings, [key], list(order), order[0], ["temp"])
    step = F.when(~F.col("prev_exists"), F.lit(0.0)).otherwise(F.abs(F.col("temp") - F.col("prev_temp")))
    return p.withColumn("step", step).drop("prev_temp", "prev_exists")


def air_water_anomaly(matched: DataFrame, key: str = "t_uid") -> DataFrame:
    """Water minus the mean air temperature of readings sharing that water temperature.

    The mean is null if any of those readings lacks an air temperature.  Also
    adds ``difference``: water minus the reading's own air temperature.
    """
    means = matched.where(F.col("temp").isNotNull()).groupBy(key, "temp").agg(
        F.avg("air_temp").alias("__mean_air"),
        F.count_if(F.col("air_temp").isNull()).alias("__n_null"))
    means = means.select(key, "temp", F.when(F.col("__n_null") == 0, F.col("__mean_air")).alias("mean_air"))
    out = matched.join(means, [key, "temp"], "left")
    return out.withColumn("anomaly", F.col("temp") - F.col("mean_air")) \
        .withColumn("difference", F.col("temp") - F.col("air_temp"))


def _above(col: str, threshold: float):
    c = F.col(col)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c > threshold), F.lit(False))


def score_out_of_water(features: DataFrame) -> DataFrame:
    """Out-of-water confidence from temp, step and anomaly; null or NaN adds nothing."""
    score = F.lit(BASE_SCORE)
    for threshold, add in TEMP_STEPS:
        score = score + F.when(_above("temp", threshold), F.lit(add)).otherwise(F.lit(0.0))
    score = score + F.when(_above("step", STEP_THRESHOLD), F.lit(STEP_SCORE)).otherwise(F.lit(0.0))
    score = score + F.when(_above("anomaly", 0.0), F.lit(ANOMALY_SCORE)).otherwise(F.lit(0.0))
    return features.withColumn("confidence", score)


def select_bottom(smoothed: DataFrame, limit: float = BOTTOM_LIMIT) -> DataFrame:
    """Readings whose smoothed score is strictly below ``limit``."""
    return smoothed.where(F.col("smoothed") < limit)
