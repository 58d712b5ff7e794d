"""Logger-file jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` and returns a DataFrame.  ``LoggerChain`` holds
the shared steps of one call: scan and decode the dropped files, classify
them, read their header blocks, parse every body line once, and derive the
declared, worksheet and reviewed deployment windows.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import manifest as mf
from tidewater.operators import readers as rd
from tidewater.functions.dates import blank_to_null, strip_ws, to_double
from tidewater.session import compilable_code, materialize
from tidewater.sources import files as fl
from tidewater.sources.tables import read_table


class LoggerChain:
    """Lazily built, shared intermediate frames of the logger loads."""

    def __init__(self, spark: SparkSession, tables_dir: str, logger_files: DataFrame | None = None,
                 store_meta: DataFrame | None = None, sheet: str = "deploy_sheet"):
        """Tables come from ``tables_dir`` unless the dropped files or the
        stored deployments are passed in (as an incremental load does).
        ``sheet`` names the worksheet table."""
        self.spark = spark
        self.tables_dir = tables_dir
        self._files = logger_files
        self._stored = store_meta
        self._sheet = sheet

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def logger_files(self) -> DataFrame:
        return self._files if self._files is not None else self.table("logger_files")

    @cached_property
    def store_meta(self) -> DataFrame:
        return self._stored if self._stored is not None else self.table("store_meta")

    @cached_property
    def scanned(self) -> DataFrame:
        return fl.scan_logger_files(self.logger_files)

    @property
    def spread(self) -> DataFrame:
        """The scanned files dealt out to all tasks.

        Their texts compress so well that a table of many files is read by one or two tasks,
        while splitting and parsing them takes long.
        """
        return fl.scan_logger_files(self.logger_files.repartition("file_id"))

    @cached_property
    def heads(self) -> DataFrame:
        """Format, header-block bounds and first lines of the scanned files, written once.

        All that header blocks and formats need, without the files' texts.
        """
        return materialize(self.spark, fl.classify(fl.with_head(self.spread)).drop("text"), "file-heads")

    @cached_property
    def classified(self) -> DataFrame:
        """Scanned files with their lines, format and header-block bounds, written once.

        Format, header and parsing properties are computed in separate written
        stages: fused into one, the plan re-derives the file's lines for each
        property and runs several times slower.  Each stage is a pass over the
        files with no shuffle.
        """
        return materialize(self.spark, fl.classify(fl.with_lines(self.spread)).drop("text", "head"), "classified-files")

    @cached_property
    def manifest(self) -> DataFrame:
        return fl.header_manifest(self.heads)

    @cached_property
    def validity(self) -> DataFrame:
        return fl.validate_manifest(self.manifest)

    @cached_property
    def arrivals(self) -> DataFrame:
        return mf.first_arrivals(self.scanned.select("file_id", "path", "received_at"),
                                 self.store_meta)

    @cached_property
    def pids(self) -> DataFrame:
        return mf.allocate_project_ids(self.arrivals, self.manifest, self.validity, self.store_meta)

    @cached_property
    def deployments(self) -> DataFrame:
        return mf.explode_deployments(self.manifest, self.validity)

    @cached_property
    def props(self) -> DataFrame:
        """Files with their parsing properties, written once and by format.

        Writing here splits the scan into two code-generated stages (the
        fused one is too large for the JVM) without any shuffle.
        """
        return materialize(self.spark, rd.file_properties(self.classified), "logger-files", ("format",))

    @cached_property
    def readings(self) -> DataFrame:
        """Every reading of every logger file, parsed once and written once."""
        props = self.props
        with compilable_code(self.spark):
            return rd.complete(materialize(self.spark, rd.parsed_lines(props).drop("path", "pressure", "marker"), "logger-readings"))

    def readings_of(self, files: DataFrame) -> DataFrame:
        """Readings of the files with a ``file_id`` in ``files``; no others are parsed."""
        wanted = self.props.join(files.select("file_id").distinct(), "file_id", "left_semi")
        return rd.readings(wanted).select("file_id", "line_no", "t_date", "temp")

    @cached_property
    def declared(self) -> DataFrame:
        """Declared windows, one row per deployment: small, written so that the
        cut of every reading broadcasts it instead of shuffling the readings."""
        return materialize(self.spark, mf.declared_windows(self.deployments, self.pids),
                           "declared-windows")

    @cached_property
    def declared_trimmed(self) -> DataFrame:
        return mf.trim_to_windows(self.readings_of(self.declared), self.declared)

    @cached_property
    def sheet(self) -> DataFrame:
        return mf.worksheet_manifest(self.table(self._sheet))

    @cached_property
    def matches(self) -> DataFrame:
        # Distinct project-ID lengths: a handful of small integers.
        lengths = [r[0] for r in self.sheet.select(F.length("pid")).where(
            F.col("pid").isNotNull()).distinct().collect()]
        return materialize(self.spark, mf.match_raw_files(self.sheet, self.logger_files, lengths),
                           "raw-file-matches")

    @cached_property
    def reviews(self) -> DataFrame:
        return materialize(self.spark, mf.resolve_review_windows(self.table("review_windows"),
                                                                 self.sheet), "review-windows")


def scan_logger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped files a load considers, content decoded to text."""
    return LoggerChain(spark, tables_dir).scanned


def skip_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped files whose path is not yet in the main deployments store."""
    c = LoggerChain(spark, tables_dir)
    return mf.skip_loaded_files(c.scanned, c.store_meta)


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logger format of each dropped file, and whether it has a header block."""
    return LoggerChain(spark, tables_dir).heads.select("file_id", "path", "format", "has_header")


def read_header_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared lists and scalar defaults of each header block."""
    return LoggerChain(spark, tables_dir).manifest.drop("path")


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each header's declared lists line up."""
    return LoggerChain(spark, tables_dir).validity


def explode_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One declared deployment per start date of each valid header."""
    return LoggerChain(spark, tables_dir).deployments


def allocate_project_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project ID of each new, valid header file."""
    return LoggerChain(spark, tables_dir).pids


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a folder load refuses, each with one reason."""
    c = LoggerChain(spark, tables_dir)
    return mf.load_rejects(c.arrivals, c.heads, c.validity)


def first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest arrival of each path not yet stored (batch form of the stream)."""
    return LoggerChain(spark, tables_dir).arrivals


def _reader(fmt: str, columns):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return rd.readings(LoggerChain(spark, tables_dir).props, [fmt]).select(*columns)
    run.__name__ = f"read_{fmt}"
    run.__doc__ = f"Readings of the files classified {fmt}."
    return run


read_minilog = _reader("minilog", ["file_id", "line_no", "t_date", "temp"])
read_seabird = _reader("seabird", ["file_id", "line_no", "t_date", "temp", "pressure", "depth_m"])
read_hobo_events = _reader("hobo_events", ["file_id", "line_no", "t_date", "temp", "inwater",
                                           "depth_m"])
read_hobo_channels = _reader("hobo_channels", ["file_id", "line_no", "t_date", "temp"])
read_staroddi = _reader("staroddi", ["file_id", "line_no", "t_date", "temp", "depth_m"])
read_cts = _reader("cts", ["file_id", "line_no", "t_date", "temp", "serial", "depth_m", "lat", "lon"])
read_generic = _reader("generic", ["file_id", "line_no", "t_date", "temp"])


def union_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of all logger formats in one samples table."""
    return rd.union_readings(LoggerChain(spark, tables_dir).readings)


def series_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading time of each logger series in file order."""
    return rd.series_extent(LoggerChain(spark, tables_dir).readings)


def sampling_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording rate of each logger series."""
    c = LoggerChain(spark, tables_dir)
    return rd.sampling_interval(c.readings, c.props)


def trim_to_declared_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of each header-declared deployment inside its declared window."""
    return LoggerChain(spark, tables_dir).declared_trimmed.select(
        "t_uid", "file_id", "line_no", "t_date", "temp")


def declared_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings inside each declared window and whether it can be used."""
    c = LoggerChain(spark, tables_dir)
    return mf.declared_window_counts(c.declared, c.declared_trimmed)


def read_worksheet_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed worksheet deployments, numbered per project ID."""
    return LoggerChain(spark, tables_dir).sheet


def match_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw logger file of each worksheet deployment."""
    return LoggerChain(spark, tables_dir).matches


def sheet_windows(c: LoggerChain) -> DataFrame:
    """Haul windows of worksheet deployments that have a raw file."""
    return c.sheet.join(c.matches.where(F.col("file_id").isNotNull()), "m_uid").select(
        F.col("m_uid").alias("t_uid"), "file_id", F.col("haul_date_start").alias("start_time"),
        F.col("haul_date_end").alias("end_time"))


def trim_to_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of each worksheet deployment inside its haul window."""
    c = LoggerChain(spark, tables_dir)
    windows = materialize(spark, sheet_windows(c), "haul-windows")
    return mf.trim_to_windows(c.readings_of(windows), windows).select("t_uid", "file_id", "line_no", "t_date", "temp")


def resolve_review_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reviewer window per worksheet deployment."""
    return LoggerChain(spark, tables_dir).reviews


def apply_review_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reviewed deployment's file cut to the reviewer's snapped window."""
    c = LoggerChain(spark, tables_dir)
    reviewed = c.matches.join(c.reviews.select(F.col("uid").alias("m_uid")), "m_uid", "left_semi")
    readings = materialize(spark, c.readings_of(reviewed), "reviewed-files")  # read to snap the windows and to cut
    return mf.apply_review_windows(readings, c.reviews, c.matches).select(
        "t_uid", "file_id", "line_no", "t_date", "temp", "qaqc_tag")


# Native header lines: ``key: value`` (modern), ``* key=value`` (legacy) or ``key,value`` (HOBO).
NATIVE_LINE = r"^\*?\s*([A-Za-z][A-Za-z ]*?)\s*[:=,]\s*(.*?)[\s,]*$"
# Recorders of files that do not name them: type and ID by format.
UNNAMED_RECORDERS = {"hobo_events": ("Hobob", None), "hobo_channels": ("Hobob", None),
                     "staroddi": ("StarOddi", "unknown"), "generic": ("Unknown", "No_Header")}


def _native_value(kvs, *keys) -> "F.Column":
    """First value of the native header whose key is one of ``keys``."""
    hit = F.filter(kvs, lambda x: x["k"].isin(*keys))
    return F.get(hit, 0)["v"]


def native_header(c: LoggerChain) -> DataFrame:
    """Each logger file's own header: project, recorder type and ID, span, and
    optional position, depth, notes and QAQC.

    Only the lines before the body are read, without the custom block.  A
    Minilog device name splits into type (first three dash parts) and ID
    (fourth); older Minilogs give both on lines of their own; Sea-Bird names
    model and serial on the line after the prompt ``S>``; HOBO gives a serial
    number.  Start and end are shifted to UTC like the readings.  CTS files, which
    hold many recorders, have no such header.
    """
    p = c.props.where(F.col("format") != "cts")
    pre = F.filter(F.slice("lines", 1, F.greatest(F.col("hdr_idx") - 1, F.lit(0))),
                   lambda l: ~l.contains("SCHEADER>") & ~l.rlike("^<[A-Z]+>"))
    kvs = F.transform(F.filter(pre, lambda l: l.rlike(NATIVE_LINE)), lambda l: F.struct(
        F.regexp_extract(l, NATIVE_LINE, 1).alias("k"), F.regexp_extract(l, NATIVE_LINE, 2).alias("v")))
    prompt = fl.first_index(pre, lambda l: l.contains("S>"))
    sb = F.when((F.col("format") == "seabird") & (prompt > 0), F.split(strip_ws(F.get(pre, prompt)), r"\s+"))
    device = _native_value(F.col("kvs"), "Source Device")
    dev_parts = F.split(device, "-")

    def ts(v):
        return F.coalesce(F.try_to_timestamp(v, F.lit("yyyy-M-d H:m:s")),
                          F.try_to_timestamp(v, F.lit("yyyy-M-d,H:m:s")))
    def utc(local):
        fixed = F.timestamp_micros(F.unix_micros(local) - (F.col("offset_min") * 60_000_000).cast("long"))
        return F.coalesce(fixed, F.to_utc_timestamp(local, F.col("zone")))

    def unnamed(i: int):
        return reduce(lambda otherwise, fmt: F.when(F.col("format") == fmt, F.lit(UNNAMED_RECORDERS[fmt][i])).otherwise(otherwise),
                      UNNAMED_RECORDERS, F.lit(None).cast("string"))
    return p.select("file_id", "format", "offset_min", "zone", kvs.alias("kvs"), sb.alias("sb")).select(
        "file_id", "format",
        _native_value(F.col("kvs"), "Study Description", "Study ID").alias("project"),
        F.coalesce(F.when(device.isNotNull(), F.array_join(F.slice(dev_parts, 1, 3), "-")),
                   _native_value(F.col("kvs"), "ID"), F.get("sb", F.lit(0)), unnamed(0)).alias("recorder_type"),
        F.coalesce(F.get(dev_parts, 3), blank_to_null(_native_value(F.col("kvs"), "Serial Number")), F.get("sb", F.lit(1)),
                   unnamed(1)).alias("recorder_id"),
        utc(ts(_native_value(F.col("kvs"), "Study Start Time", "Start Time"))).alias("h_start"),
        utc(ts(_native_value(F.col("kvs"), "Study Stop Time", "Finish Time"))).alias("h_end"),
        to_double(_native_value(F.col("kvs"), "Latitude")).alias("lat"),
        to_double(_native_value(F.col("kvs"), "Longitude")).alias("lon"),
        to_double(_native_value(F.col("kvs"), "Depth")).alias("depth_m"),
        _native_value(F.col("kvs"), "Port").alias("port"),
        _native_value(F.col("kvs"), "Notes").alias("notes"),
        _native_value(F.col("kvs"), "QAQC").alias("qaqc"))


def native_metadata(c: LoggerChain) -> DataFrame:
    """Each file's own header, with the recording rate of its series.

    Start and end fall back to the file's first and last reading.
    """
    ext = rd.series_extent(c.readings).where(F.col("serial").isNull()).drop("serial", "n_readings")
    rate = rd.sampling_interval(c.readings, c.props).where(F.col("serial").isNull()).drop("serial")
    out = native_header(c).join(ext, "file_id", "left").join(rate, "file_id", "left")
    return out.select("file_id", "format", "project", "recorder_type", "recorder_id",
                      F.coalesce("h_start", "start_time").alias("start_time"),
                      F.coalesce("h_end", "end_time").alias("end_time"), "recording_rate",
                      "port", "lat", "lon", "depth_m", "notes", "qaqc")


def cts_recorders(c: LoggerChain) -> DataFrame:
    """The recorder type that the first line of each CTS file names."""
    p = c.props.where(F.col("format") == "cts")
    header = F.transform(F.split(F.get("lines", F.lit(0)), F.col("sep")), lambda x: F.lower(strip_ws(x)))
    first = F.split(F.get("lines", F.lit(1)), F.col("sep"))
    at = F.array_position(header, "recorder").cast("int")
    return p.select("file_id", blank_to_null(F.when(at > 0, F.get(first, at - 1))).alias("recorder_type"))


def read_native_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each logger file's own header says; a CTS file gives one row for each of its loggers."""
    c = LoggerChain(spark, tables_dir)
    cts = c.readings.where(F.col("format") == "cts")
    loggers = rd.series_extent(cts).where("serial IS NOT NULL").join(
        rd.sampling_interval(cts, c.props).where("serial IS NOT NULL"), ["file_id", "serial"], "left").join(
        cts_recorders(c), "file_id").select(
        "file_id", F.lit("cts").alias("format"), "recorder_type", F.col("serial").alias("recorder_id"), "start_time",
        "end_time", "recording_rate")
    return native_metadata(c).unionByName(loggers, allowMissingColumns=True)


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-header line of each file and the 0-based cell of each quantity."""
    return LoggerChain(spark, tables_dir).props.select(
        "file_id", "format", "hdr_idx", "sep", "i_date", "i_time", "i_temp", "i_pressure",
        "i_marker", "i_serial", "i_depth", "i_lat", "i_lon")


# Spellings of the degree sign repaired in header lines, with their unit.
DEGREE_SPELLINGS = r"(\?|\*|deg ?)([CF])\b"


def clean_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header lines before each file's body, without the custom block, tabs or
    doubled commas, with degree-sign spellings repaired."""
    p = LoggerChain(spark, tables_dir).props
    lines = p.select("file_id", "block_start", "block_end",
                     F.posexplode(F.slice("lines", 1, F.col("hdr_idx"))).alias("pos", "line"))
    in_block = F.coalesce((F.col("pos") + 1).between(F.col("block_start"), F.col("block_end")), F.lit(False))
    cleaned = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.col("line"), "\t", ""),
                                                ",,+", ","), DEGREE_SPELLINGS, "°$2")
    return lines.where(~in_block).select(
        "file_id", (F.col("pos") + 1).cast("long").alias("line_no"), cleaned.alias("line"))
