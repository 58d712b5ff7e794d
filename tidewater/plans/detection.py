"""Bottom-detection jobs over receiver series.

A series is one buffered receiver deployment (its ``t_uid``); a reading is
identified by its source line (``export_path``, ``line_no``).  The chain:
series extents, eligible and nearest weather station, nearest-in-time air
temperature, step change, air-water anomaly, out-of-water score, spline
smoothing, and the bottom selection.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import detect, weather
from tidewater.operators.asof import nearest_in_time
from tidewater.operators.joins import join_null_safe
from tidewater.operators.receivers import DEPLOYMENT_KEY
from tidewater.operators.spline import smooth_scores as spline_smooth
from tidewater.plans.receivers import ReceiverChain
from tidewater.session import materialize
from tidewater.sources.tables import read_table

KEY = "t_uid"


class DetectionChain:
    """Shared frames of the detection jobs, built lazily once per call."""

    def __init__(self, spark: SparkSession, tables_dir: str, readings: DataFrame | None = None,
                 positions: DataFrame | None = None):
        """Receiver series by default; other series may be passed in.

        ``readings`` has ``export_path`` (the source file), ``line_no``,
        ``t_uid``, ``t_date`` and ``temp``; ``positions`` has ``t_uid``,
        ``lat`` and ``lon``, the declared position of each series.
        """
        self.spark = spark
        self.tables_dir = tables_dir
        self.rc = ReceiverChain(spark, tables_dir)
        self._readings = readings
        self._positions = positions

    @cached_property
    def readings(self) -> DataFrame:
        src = self._readings if self._readings is not None else self.rc.readings
        return materialize(self.spark, src.select("export_path", "line_no", KEY, "t_date", "temp"))

    @cached_property
    def positions(self) -> DataFrame:
        if self._positions is not None:
            return self._positions.select(KEY, "lat", "lon")
        return join_null_safe(
            self.rc.windows.select(*DEPLOYMENT_KEY, "m_uid"),
            self.rc.deployments.select(*DEPLOYMENT_KEY, "dep_lat", "dep_long"),
            list(DEPLOYMENT_KEY),
        ).select(F.col("m_uid").alias(KEY), F.col("dep_lat").alias("lat"),
                 F.col("dep_long").alias("lon"))

    @cached_property
    def stations(self) -> DataFrame:
        return weather.station_inventory(read_table(self.spark, self.tables_dir, "wx_stations"))

    @cached_property
    def hourly(self) -> DataFrame:
        return weather.hourly_air_temp(read_table(self.spark, self.tables_dir, "wx_hourly"))

    @cached_property
    def extents(self) -> DataFrame:
        ext = weather.series_extents(self.readings, KEY)
        return materialize(self.spark, ext.join(self.positions, KEY, "left"), "series-extents")

    @cached_property
    def eligible(self) -> DataFrame:
        return weather.eligible_stations(self.extents, self.stations)

    @cached_property
    def nearest(self) -> DataFrame:
        return materialize(self.spark, weather.nearest_station(self.eligible, KEY), "nearest-stations")

    @cached_property
    def matched(self) -> DataFrame:
        series = self.nearest.join(self.extents, KEY).select(
            KEY, "station_id", "first_time", "last_time")
        cands = weather.weather_candidates(self.readings, series, self.hourly, KEY)
        return materialize(self.spark, nearest_in_time(
            self.readings, cands, KEY, "t_date", "air_time", ["air_temp"]))

    @cached_property
    def features(self) -> DataFrame:
        stepped = detect.step_change(self.matched, KEY)
        return materialize(self.spark, detect.air_water_anomaly(stepped, KEY))

    @cached_property
    def scored(self) -> DataFrame:
        return detect.score_out_of_water(self.features)

    @cached_property
    def smoothed(self) -> DataFrame:
        return spline_smooth(self.scored, KEY, "t_date", "confidence", "smoothed")


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather stations with position and hourly-data years."""
    return DetectionChain(spark, tables_dir).stations


def hourly_air_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly air temperature, one row per station and hour."""
    return DetectionChain(spark, tables_dir).hourly


def eligible_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose hourly record covers each series' years."""
    return DetectionChain(spark, tables_dir).eligible.select(KEY, "station_id")


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest eligible station of each series."""
    return DetectionChain(spark, tables_dir).nearest


def nearest_air_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air temperature nearest in time to every reading."""
    return DetectionChain(spark, tables_dir).matched.select(
        "export_path", "line_no", KEY, "t_date", "air_time", "air_temp")


def step_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute temperature change from the previous reading of the series."""
    c = DetectionChain(spark, tables_dir)
    return detect.step_change(c.readings, KEY).select("export_path", "line_no", KEY, "t_date", "step")


def air_water_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Water minus mean matched air temperature per exact water temperature."""
    c = DetectionChain(spark, tables_dir)
    return detect.air_water_anomaly(c.matched, KEY).select(
        "export_path", "line_no", KEY, "anomaly", "difference")


def score_out_of_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-water confidence of every reading."""
    return DetectionChain(spark, tables_dir).scored.select("export_path", "line_no", KEY, "confidence")


def smooth_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spline-smoothed out-of-water score of every reading."""
    return DetectionChain(spark, tables_dir).smoothed.select(
        "export_path", "line_no", KEY, "t_date", "confidence", "smoothed")


def select_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose smoothed score is below 1."""
    return detect.select_bottom(DetectionChain(spark, tables_dir).smoothed).select(
        "export_path", "line_no", KEY, "t_date", "temp", "smoothed")


def detect_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings likely taken on the sea floor, with the features that decided it."""
    c = DetectionChain(spark, tables_dir)
    judged = c.nearest.select(KEY).distinct()  # a series without a station in reach is not judged
    return detect.select_bottom(c.smoothed).join(judged, KEY, "left_semi").select(
        "export_path", "line_no", KEY, "t_date", "temp", "air_time", "air_temp", "step",
        "anomaly", "confidence", "smoothed")
