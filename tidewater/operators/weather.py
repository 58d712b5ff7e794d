"""Weather stations and hourly air temperature, matched to sensor series.

The station inventory is a dimension table; the hourly table is a fact
table joined by station and month.  Every join here is an equi join, so it
shuffles on its keys at any size and adaptive execution broadcasts a side
only once its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import strip_ws
from tidewater.functions.geo import haversine_m

# Shift applied to hourly observation times before matching, seconds.
WEATHER_SHIFT_SECONDS = 60


def station_inventory(stations: DataFrame) -> DataFrame:
    """Station list with trimmed names, position and hourly-data years."""
    return stations.select(
        "station_id", strip_ws(F.col("station_name")).alias("station_name"), "lat", "lon",
        F.col("hly_first_year").cast("int").alias("hly_first_year"),
        F.col("hly_last_year").cast("int").alias("hly_last_year"))


def hourly_air_temp(hourly: DataFrame) -> DataFrame:
    """One row per station and hour; repeated rows keep their smallest value."""
    return hourly.groupBy("station_id", "obs_time").agg(F.min("air_temp").alias("air_temp"))


def series_extents(readings: DataFrame, key: str = "t_uid") -> DataFrame:
    """First and last reading time of each series."""
    return readings.groupBy(key).agg(F.min("t_date").alias("first_time"),
                                     F.max("t_date").alias("last_time"))


def eligible_stations(extents: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations whose hourly record starts strictly before the series' first
    year and ends in or after its last year.

    A station can only serve series whose first year lies in
    ``(hly_first_year, hly_last_year]``, so each station is expanded to those
    years and joined on the series' first year; the last-year test is a
    filter.  The join is an equi join, never a nested loop over all pairs.
    """
    st = stations.where(
        F.col("hly_first_year").isNotNull() & F.col("hly_last_year").isNotNull()
        & (F.col("hly_last_year") > F.col("hly_first_year"))
    ).select(
        "station_id", "hly_first_year", "hly_last_year", F.col("lat").alias("st_lat"),
        F.col("lon").alias("st_lon"),
        F.explode(F.sequence(F.col("hly_first_year") + 1, F.col("hly_last_year"))).alias("first_year"))
    e = extents.withColumn("first_year", F.year("first_time")).withColumn("last_year", F.year("last_time"))
    return e.join(st, "first_year").where(F.col("hly_last_year") >= F.col("last_year"))


def nearest_station(candidates: DataFrame, key: str = "t_uid") -> DataFrame:
    """Nearest candidate station by haversine distance; ties to the lowest id.

    ``candidates`` carries the series position as ``lat``/``lon`` and the
    station position as ``st_lat``/``st_lon``.
    """
    d = candidates.withColumn(
        "distance_m", haversine_m(F.col("lat"), F.col("lon"), F.col("st_lat"), F.col("st_lon")))
    best = d.where(F.col("distance_m").isNotNull()).groupBy(key).agg(
        F.min(F.struct("distance_m", "station_id")).alias("b"))
    return best.select(key, F.col("b.station_id").alias("station_id"),
                       F.col("b.distance_m").alias("distance_m"))


def weather_candidates(readings: DataFrame, series: DataFrame, hourly: DataFrame,
                       key: str = "t_uid",
                       shift_seconds: int = WEATHER_SHIFT_SECONDS) -> DataFrame:
    """Hourly rows usable for each series.

    Rows of the series' station in the calendar months (UTC) that hold a
    reading of the series, shifted forward by ``shift_seconds`` and kept when
    the shifted time lies within the series' first and last reading.
    ``series`` has ``key, station_id, first_time, last_time``.
    """
    months = readings.select(key, F.date_trunc("month", "t_date").alias("month")).distinct()
    wanted = months.join(series, key)
    hourly_m = hourly.withColumn("month", F.date_trunc("month", "obs_time"))
    shifted = wanted.join(hourly_m, ["station_id", "month"]).select(
        key, (F.col("obs_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                     F.lit(shift_seconds))).alias("air_time"),
        "air_temp", "first_time", "last_time")
    return shifted.where(F.col("air_time").between(F.col("first_time"), F.col("last_time"))) \
        .select(key, "air_time", "air_temp")
