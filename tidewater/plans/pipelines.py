"""End-to-end logger loads: from dropped files or a worksheet to staged tables.

Both loads reduce their input to one table of deployments (``DEPLOYMENT``
columns below), each tied to one logger file and a declared window, then
share the same steps:

1. suggest an on-bottom window: the declared window when it holds
   readings (``UserDef_Informed``), else the bottom detector's result over
   the whole series (``Auto_Filtered``, or ``Code_Informed`` when no end was
   declared); the suggestion runs from the first to the last kept reading;
2. take the reviewer's window where one exists (snapped to real readings,
   ``Plot_Clicked_Filtered``), else the suggestion; a deployment with
   neither is rejected;
3. cut the file's readings to that window and give each reading a position
   and depth by its format's rule (column, file header, deployment);
4. build the stored deployment row: identity and position from the
   manifest or, where it leaves them blank, from the file's own header; rate
   and recording span from the file, the kept span from the final window, and
   provenance tags in ``qaqc``;
5. append readings, then deployments, to the staged store.

Every step is a join on the deployment or file key plus filters and
aggregations; the detector runs only on deployments that need it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import blank_to_null
from tidewater.functions.geo import west_longitude
from tidewater.operators import detect
from tidewater.operators import manifest as mf
from tidewater.operators import readers as rd
from tidewater.operators.store import DEPLOYMENTS_SCHEMA, Store, conform
from tidewater.plans.detection import DetectionChain
from tidewater.plans.loggers import LoggerChain, native_header, native_metadata, sheet_windows
from tidewater.session import materialize, run_dir

# Provenance tags of the window-choice branches.
TAG_DECLARED = "UserDef_Informed"
TAG_DETECTED = "Auto_Filtered"
TAG_NO_END = "Code_Informed"

# Days around a suggestion shown to a reviewer when it keeps under half the readings.
REVIEW_MARGIN_DAYS = 5

DEPLOYMENT = ("t_uid", "pid", "file_id", "path", "start_time", "end_time", "lat", "lon",
              "depth_m", "project", "location", "port", "notes", "qaqc", "recorder_type",
              "recorder_id", "recording_rate")


# Manifest fields that a file's own header fills where they are blank.
HEADER_FIELDS = ("project", "port", "recorder_type", "recorder_id", "lat", "lon", "depth_m", "notes")


def header_places(c: LoggerChain) -> DataFrame:
    """Position and depth in each file's own header, for files that give any.

    A small table, written so that readings need not be shuffled to join it.
    """
    places = native_header(c).select("file_id", F.col("lat").alias("h_lat"), F.col("lon").alias("h_lon"),
                                     F.col("depth_m").alias("h_depth"))
    return materialize(c.spark, places.where(F.coalesce("h_lat", "h_lon", "h_depth").isNotNull()), "header-places")


def series_id(serial: str) -> Column:
    """The ID of a series: its file's, or one of its own for a logger that shares a file with others."""
    return F.when(F.col(serial).isNull(), F.col("file_id")).otherwise(F.xxhash64("file_id", serial))


class LoggerLoad:
    """Shared frames of one logger load over a deployments table.

    Within a load ``file_id`` is the ID of a series, so a deployment on a CTS file gets the
    readings of its own logger only.  What a load returns holds the file's real ID.
    """

    def __init__(self, chain: LoggerChain, deployments: DataFrame):
        self.c = chain
        self.spark = chain.spark
        # One row per deployment, read by every step: written once.
        d = deployments.select(*DEPLOYMENT).join(chain.props.where("format = 'cts'").select(
            "file_id", F.lit(True).alias("shared")), "file_id", "left")
        d = d.withColumn("logger", F.when(F.col("shared"), F.coalesce("recorder_id", F.lit(""))))
        self.deployments = materialize(chain.spark, d.select(
            *[c for c in DEPLOYMENT if c != "file_id"], series_id("logger").alias("file_id"), F.col("file_id").alias("source_file")),
            "deployments")

    @cached_property
    def readings(self) -> DataFrame:
        return self.c.readings.withColumn("file_id", series_id("serial"))

    @cached_property
    def declared_counts(self) -> DataFrame:
        """Small, written so that its users do not go through all readings again."""
        windows = self.deployments.select("t_uid", "file_id", "start_time", "end_time")
        trimmed = mf.trim_to_windows(self.readings.select("file_id", "line_no", "t_date", "temp"),
                                     windows)
        return materialize(self.spark, mf.declared_window_counts(windows, trimmed), "declared-counts")

    @cached_property
    def detected(self) -> DataFrame:
        """Bottom detection over the whole series of deployments that need it."""
        d = self.deployments.join(self.declared_counts.select("t_uid", "usable"), "t_uid")
        # Small, written so that the readings need not be shuffled to join it.
        need = materialize(self.spark, d.where(F.col("end_time").isNull() | ~F.col("usable")).select(
            "t_uid", "file_id", "path", "lat", "lon"), "undecided")
        series = self.readings.join(need.select("t_uid", "file_id", "path"), "file_id").select(
            F.col("path").alias("export_path"), "line_no", "t_uid", "t_date", "temp")
        chain = DetectionChain(self.spark, self.c.tables_dir, readings=series,
                               positions=need.select("t_uid", "lat", "lon"))
        # without a weather station in reach there is nothing to judge a series by
        bottom = detect.select_bottom(chain.smoothed).join(chain.nearest.select("t_uid").distinct(), "t_uid", "left_semi")
        return bottom.groupBy("t_uid").agg(F.min("t_date").alias("det_start"),
                                           F.max("t_date").alias("det_end"))

    @cached_property
    def suggestions(self) -> DataFrame:
        """Suggested window and its branch tag, one row per deployment."""
        d = self.deployments.select("t_uid", "end_time").join(
            self.declared_counts.select("t_uid", "usable", "first_time", "last_time"), "t_uid")
        d = d.join(self.detected, "t_uid", "left")
        use_declared = F.col("end_time").isNotNull() & F.col("usable")
        tag = F.when(use_declared, F.lit(TAG_DECLARED)).when(
            F.col("end_time").isNull(), F.lit(TAG_NO_END)).otherwise(F.lit(TAG_DETECTED))
        return materialize(self.spark, d.select(
            "t_uid", tag.alias("suggest_tag"),
            F.when(use_declared, F.col("first_time")).otherwise(F.col("det_start")).alias("sug_start"),
            F.when(use_declared, F.col("last_time")).otherwise(F.col("det_end")).alias("sug_end")),
            "suggestions")

    @cached_property
    def reviews(self) -> DataFrame:
        known = self.deployments.select(F.col("t_uid").alias("m_uid"))
        return mf.resolve_review_windows(self.c.table("review_windows"), known)

    @cached_property
    def reviewed_cut(self) -> DataFrame:
        matches = self.deployments.select(F.col("t_uid").alias("m_uid"), "file_id")
        return mf.apply_review_windows(self.readings, self.reviews, matches)

    def _suggested_cut(self, suggestions: DataFrame) -> DataFrame:
        windows = suggestions.where(F.col("sug_start").isNotNull()).join(
            self.deployments.select("t_uid", "file_id"), "t_uid").select(
            "t_uid", "file_id", F.col("sug_start").alias("start_time"), F.col("sug_end").alias("end_time"))
        return mf.trim_to_windows(self.readings, windows, expand=False)

    def _placed(self, cut: DataFrame) -> DataFrame:
        """Readings cut to windows, with position, depth and their file's real ID."""
        d = self.deployments.select("t_uid", "source_file", F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"),
                                    F.col("depth_m").alias("d_depth"))
        out = rd.resolve_position_depth(cut.join(d, "t_uid").join(header_places(self.c), "file_id", "left"))
        return out.select("t_uid", F.col("source_file").alias("file_id"), "line_no", "t_date", "lat_dd", "lon_dd", "temp",
                          "depth_m", "inwater")

    @property
    def suggested_readings(self) -> DataFrame:
        """Readings of every deployment inside its suggested window, reviewed or not."""
        return self._placed(self._suggested_cut(self.suggestions))

    @cached_property
    def final_readings(self) -> DataFrame:
        """Readings of every deployment inside its final window."""
        reviewed = self.reviews.select(F.col("uid").alias("t_uid"))
        suggested = self._suggested_cut(self.suggestions.join(reviewed, "t_uid", "left_anti"))
        return materialize(self.spark, self._placed(suggested.unionByName(self.reviewed_cut.drop("qaqc_tag"))), "final-readings")

    @cached_property
    def headers(self) -> DataFrame:
        """What each deployment's file says of itself, small enough to be written once."""
        own = native_header(self.c).join(self.deployments, "file_id", "left_semi")
        return materialize(self.spark, own.select(
            "file_id", *[F.col(name).alias(f"h_{name}") for name in (*HEADER_FIELDS, "qaqc")]), "headers")

    @cached_property
    def provenance(self) -> DataFrame:
        """Space-separated tags: manifest QAQC, the file's QAQC, window branch, then review."""
        d = self.deployments.select("t_uid", "file_id", "qaqc").join(
            self.headers.select("file_id", "h_qaqc"), "file_id", "left").join(
            self.suggestions.select("t_uid", "suggest_tag"), "t_uid", "left")
        d = d.join(self.reviews.select(F.col("uid").alias("t_uid"), F.lit(mf.REVIEW_TAG).alias("rtag")),
                   "t_uid", "left")
        return d.select("t_uid", F.concat_ws(" ", blank_to_null(F.col("qaqc")), blank_to_null(F.col("h_qaqc")),
                                             "suggest_tag", "rtag").alias("qaqc"))

    @cached_property
    def deployment_rows(self) -> DataFrame:
        """The stored deployment row of every deployment with kept readings."""
        kept = self.final_readings.groupBy("t_uid").agg(
            F.min("t_date").alias("haul_date_start"), F.max("t_date").alias("haul_date_end"))
        extent = rd.series_extent(self.readings)
        rate = rd.sampling_interval(self.readings, self.c.props)
        d = self.deployments.join(kept, "t_uid").join(self.headers, "file_id", "left")
        d = d.withColumns({name: F.coalesce(name, f"h_{name}") for name in HEADER_FIELDS})
        per_file = extent.select(
            "file_id", F.col("start_time").alias("start_time_file"),
            F.col("end_time").alias("end_time_file")).join(
            rate.select("file_id", F.col("recording_rate").alias("recording_rate_file")), "file_id", "left")
        d = d.join(per_file, "file_id", "left").join(
            self.provenance.withColumnRenamed("qaqc", "qaqc_tags"), "t_uid", "left")
        return conform(d.select(
            F.col("t_uid").alias("m_uid"), "pid", "project", "location", "recorder_type",
            "recorder_id", F.col("start_time_file").alias("start_date"),
            F.col("end_time_file").alias("end_date"),
            F.coalesce(F.col("recording_rate_file"), F.col("recording_rate")).alias("recording_rate"),
            "port", F.col("path").alias("file_s"), F.col("lat").alias("m_lat_dd"),
            west_longitude(F.col("lon")).alias("m_lon_dd"),
            F.col("depth_m").alias("observed_depth_meters"), F.lit("Celsius").alias("units_for_temp"),
            F.col("qaqc_tags").alias("qaqc"), "notes", "haul_date_start", "haul_date_end"),
            DEPLOYMENTS_SCHEMA)

    @cached_property
    def window_rejects(self) -> DataFrame:
        """Deployments left with no window: no review, and no usable suggestion."""
        has = self.final_readings.select("t_uid").distinct()
        return self.deployments.join(has, "t_uid", "left_anti").select(
            F.col("t_uid").alias("m_uid"), "path", F.col("source_file").alias("file_id"), F.lit("no_window").alias("reason"))

    def review_context(self) -> DataFrame:
        """Readings flagged suggested or not, cropped around the suggestion when
        it keeps under half of them."""
        windows = self.deployments.select("t_uid", "file_id", "source_file").join(
            self.suggestions.select("t_uid", "sug_start", "sug_end"), "t_uid", "left")
        suggested = F.coalesce(F.col("t_date").between(F.col("sug_start"), F.col("sug_end")), F.lit(False))
        whole = self.readings.select("file_id", "line_no", "t_date", "temp")
        # The crop is one span of time per deployment: small, written so that the readings need not be shuffled to join it.
        share = whole.join(materialize(self.spark, windows, "suggested-windows"), "file_id").groupBy("t_uid").agg(
            F.avg(suggested.cast("double")).alias("share"))
        margin = F.expr(f"INTERVAL {REVIEW_MARGIN_DAYS} DAYS")
        crop = (F.col("share") < 0.5) & F.col("sug_start").isNotNull()
        spans = materialize(self.spark, windows.join(share, "t_uid").select(
            "*", F.when(crop, F.col("sug_start") - margin).alias("from"), F.when(crop, F.col("sug_end") + margin).alias("to")), "review-spans")
        shown = whole.join(spans, "file_id").where(F.col("from").isNull() | F.col("t_date").between(F.col("from"), F.col("to")))
        return shown.select("t_uid", F.col("source_file").alias("file_id"), "line_no", "t_date", "temp", suggested.alias("suggested"))


def folder_deployments(c: LoggerChain) -> DataFrame:
    """Declared deployments of the new, valid header files of a folder.

    Recorder and rate come from each file's own header.
    """
    man = c.manifest.select("file_id", "path", *[
        blank_to_null(F.col(name)).alias(name) for name in ("project", "location", "port", "notes")])
    own = native_metadata(c).select("file_id", "recorder_type", "recorder_id", F.col("recording_rate").cast("string"))
    d = c.declared.join(c.pids, "file_id").join(man, "file_id").join(own, "file_id", "left")
    return d.select(
        "t_uid", "pid", "file_id", "path", "start_time", "end_time", "lat",
        F.col("lon_w").alias("lon"), "depth_m", "project", "location", "port", "notes",
        F.lit(None).cast("string").alias("qaqc"), "recorder_type", "recorder_id", "recording_rate")


def sheet_deployments(c: LoggerChain) -> DataFrame:
    """Worksheet deployments with a raw file, windows from their haul dates."""
    w = sheet_windows(c)
    s = c.sheet.join(w.select(F.col("t_uid").alias("m_uid"), "file_id"), "m_uid")
    s = s.join(c.matches.select("m_uid", "path"), "m_uid")
    return s.select(
        F.col("m_uid").alias("t_uid"), "pid", "file_id", "path",
        F.col("haul_date_start").alias("start_time"),
        F.when(F.col("haul_date_start") == F.col("haul_date_end"),
               F.col("haul_date_start") + F.expr("INTERVAL 24 HOURS"))
        .otherwise(F.col("haul_date_end")).alias("end_time"),
        "lat", "lon", F.col("observed_depth").alias("depth_m"), "project", "location", "port",
        "notes", "qaqc", "recorder_type", "recorder_id", "recording_rate")


def _stage(load: LoggerLoad, refused: DataFrame, store: Store) -> None:
    """Add a load to the staged side of a store, with what was refused before and in it."""
    rejects = refused.unionByName(load.window_rejects, allowMissingColumns=True)
    store.append(load.final_readings, load.deployment_rows, staged=True, rejects=rejects)


def refused_files(c: LoggerChain) -> DataFrame:
    """Dropped files that a folder load refuses.

    Beside those of ``load_rejects`` these are CTS files: nothing in a folder says when and where
    each of their loggers lay, so they are loaded by worksheet.
    """
    shared = c.arrivals.join(c.heads.where("format = 'cts' AND NOT has_header").select("file_id"), "file_id", "left_semi")
    return mf.load_rejects(c.arrivals, c.heads, c.validity).unionByName(
        shared.select("path", "file_id", F.lit("needs_worksheet").alias("reason")))


def stage_folder_load(c: LoggerChain, store: Store) -> None:
    """Load the chain's dropped files into the staged side of a store."""
    _stage(LoggerLoad(c, folder_deployments(c)), refused_files(c), store)


def _new_store(c: LoggerChain, label: str) -> Store:
    return Store(c.spark, run_dir(c.spark, label), main_base=c.store_meta)


def ingest_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder load into the staged store; returns the staged deployment rows."""
    c = LoggerChain(spark, tables_dir)
    store = _new_store(c, "ingest-directory")
    stage_folder_load(c, store)
    return store.deployments(staged=True)


def ingest_worksheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksheet load into the staged store; returns the staged deployment rows."""
    c = LoggerChain(spark, tables_dir)
    store = _new_store(c, "ingest-worksheet")
    refused = c.matches.where("match_kind = 'missing'").select("m_uid", F.lit("no_raw_file").alias("reason"))
    _stage(LoggerLoad(c, sheet_deployments(c)), refused, store)
    return store.deployments(staged=True)


def _of_all_deployments(spark: SparkSession, tables_dir: str, part: Callable[[LoggerLoad], DataFrame]) -> DataFrame:
    """``part`` of the folder load and of the worksheet load, told apart by ``declared_in``.

    The two are loads of their own, since a worksheet may use the IDs of a header.
    """
    c = LoggerChain(spark, tables_dir)
    header, sheet = (part(LoggerLoad(c, d)) for d in (folder_deployments(c), sheet_deployments(c)))
    return header.withColumn("declared_in", F.lit("header")).unionByName(
        sheet.withColumn("declared_in", F.lit("worksheet")))


def suggest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested on-bottom window and branch tag of each deployment."""
    return _of_all_deployments(spark, tables_dir, lambda load: load.suggestions)


def review_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings a reviewer sees for each deployment."""
    return _of_all_deployments(spark, tables_dir, lambda load: load.review_context())


def qaqc_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provenance tags of each deployment's window."""
    return _of_all_deployments(spark, tables_dir, lambda load: load.provenance)


def merge_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored deployment rows of both loads, before staging."""
    return _of_all_deployments(spark, tables_dir, lambda load: load.deployment_rows)


def resolve_position_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final readings of both loads with position and depth resolved."""
    return _of_all_deployments(spark, tables_dir, lambda load: load.final_readings)


def declared_places(c: LoggerChain) -> DataFrame:
    """Each file's deployments from its header block, then the worksheet, as the array ``places``."""
    def place(first: int, order: str, start: str, end: str, lat: str, lon: str, depth: str):
        return F.struct(F.lit(first).alias("source"), F.col(order).cast("string").alias("order"), F.col(start).alias("start"),
                        mf.expanded_end(F.col(start), F.col(end)).alias("end"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.col(depth).alias("depth"))
    header = c.deployments.select("file_id", place(0, "j", "start_time", "end_time", "lat", "lon_w", "depth_m").alias("p"))
    sheet = c.sheet.join(c.matches.where("file_id is not null").select("m_uid", "file_id"), "m_uid").select(
        "file_id", place(1, "m_uid", "haul_date_start", "haul_date_end", "lat", "lon", "observed_depth").alias("p"))
    return materialize(c.spark, header.unionByName(sheet).groupBy("file_id").agg(
        F.array_sort(F.collect_list("p")).alias("places")), "declared-places")


def standardize_loggers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of every logger file with position and depth resolved.

    Where a file serves several deployments, a reading belongs to the first
    whose window holds it, and to none outside all windows.
    """
    c = LoggerChain(spark, tables_dir)
    at = F.col("t_date")
    within = F.filter("places", lambda p: (p["start"] <= at) & (at <= F.coalesce(p["end"], at)))
    own = F.when(F.size("places") == 1, F.get("places", F.lit(0))).otherwise(F.get(within, F.lit(0)))
    r = c.readings
    r = r.join(declared_places(c), "file_id", "left").withColumn("own", own).select(
        *r.columns, F.col("own.lat").alias("d_lat"), F.col("own.lon").alias("d_lon"), F.col("own.depth").alias("d_depth"))
    return rd.resolve_position_depth(r.join(header_places(c), "file_id", "left")).select(
        "file_id", "serial", "line_no", "format", "t_date", "temp", "lat_dd", "lon_dd", "depth_m", "inwater")


def standardized_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logger series behind the samples: recorder, span, rate and number of readings."""
    c = LoggerChain(spark, tables_dir)
    series = rd.series_extent(c.readings).join(native_header(c).select(
        "file_id", "format", "project", "recorder_type", "recorder_id"), "file_id", "left")
    rate = rd.sampling_interval(c.readings, c.props).withColumnRenamed("serial", "of").withColumnRenamed("file_id", "in_file")
    return series.join(rate, (F.col("file_id") == F.col("in_file")) & F.col("serial").eqNullSafe(F.col("of")), "left").select(
        "file_id", "serial", F.coalesce("format", F.lit("cts")).alias("format"), "project", "recorder_type",
        F.coalesce("serial", "recorder_id").alias("recorder_id"), "start_time", "end_time", "recording_rate", "n_readings")


def folder_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything a folder load refuses: files (unknown format, no header block,
    lists that do not line up) and declared deployments left with no window."""
    c = LoggerChain(spark, tables_dir)
    load = LoggerLoad(c, folder_deployments(c))
    return refused_files(c).unionByName(
        load.window_rejects.drop("m_uid"))
