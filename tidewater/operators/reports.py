"""Reporting jobs over the readings table: weekly means, classes, map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import shortest_double_text, week_start

N_CLASSES = 99
# Mapped region: longitude and latitude bounds, degrees.
MAP_LON = (-70.0, -55.0)
MAP_LAT = (41.5, 49.0)


def weekly_position_mean(readings: DataFrame) -> DataFrame:
    """Mean temperature per position and Monday-start UTC week."""
    return readings.where(F.col("temp").isNotNull()).groupBy(
        "lat_dd", "lon_dd", week_start(F.col("t_date")).alias("week_start")
    ).agg(F.avg("temp").alias("mean_temp"), F.count(F.lit(1)).alias("n_readings")).select(
        "lat_dd", "lon_dd",
        # Null when either coordinate is missing: half a position is no position.
        F.concat(shortest_double_text(F.col("lat_dd")), F.lit(","),
                 shortest_double_text(F.col("lon_dd"))).alias("pos"),
        "week_start", "mean_temp", "n_readings",
    )


def temperature_classes(weekly: DataFrame, n: int = N_CLASSES) -> DataFrame:
    """Equal-width, right-closed classes from floor(min) to ceil(max) of all rows.

    The bounds are one aggregated row, fetched to the driver as two numbers.
    """
    bounds = weekly.agg(F.floor(F.min("mean_temp")).alias("lo"),
                        F.ceil(F.max("mean_temp")).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or hi is None or hi == lo:
        cls = F.lit(1)
    else:
        cls = F.greatest(F.lit(1), F.ceil((F.col("mean_temp") - F.lit(float(lo))) * n
                                          / F.lit(float(hi - lo))))
    return weekly.select("lat_dd", "lon_dd", "week_start", "mean_temp",
                         cls.cast("int").alias("temp_class"))


def weekly_map_layers(classes: DataFrame, lon=MAP_LON, lat=MAP_LAT) -> DataFrame:
    """Numbered points per week inside the mapped region."""
    inside = classes.where(F.col("lon_dd").between(*lon) & F.col("lat_dd").between(*lat))
    # One week holds one point per position, so the window partition stays small.
    num = F.row_number().over(Window.partitionBy("week_start").orderBy("lat_dd", "lon_dd"))
    return inside.select("week_start", num.cast("int").alias("point_no"), "lat_dd", "lon_dd",
                         "mean_temp", "temp_class")


def write_map_layers(layers: DataFrame, path: str) -> None:
    """Write one folder per week."""
    layers.withColumn("week", F.date_format("week_start", "yyyy-MM-dd")) \
        .write.mode("overwrite").partitionBy("week").parquet(path)


def merged_view(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Readings joined with their deployment's attributes."""
    d = deployments.select("m_uid", "project", "location", "recorder_type", "recorder_id",
                           "haul_date_start", "haul_date_end")
    return readings.join(d, readings["t_uid"] == d["m_uid"], "inner").select(
        "t_uid", "t_date", "lat_dd", "lon_dd", "temp", "project", "location",
        "recorder_type", "recorder_id", "haul_date_start", "haul_date_end")
