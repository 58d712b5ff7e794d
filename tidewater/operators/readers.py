"""Logger readers: every classified file's lines become readings.

The seven logger formats differ only in where their body starts, how a line
splits into cells, which cells hold the date, time and temperature, the
date pattern, the time zone and the temperature unit.  Those are file
properties, derived on the file's row (see ``tidewater.sources.files``).
The files of each format are then read by a plan that holds only that format's
expressions: their lines are exploded once and parsed with no shuffle.  Only the
HOBO water-detect flag, a running state along the lines of a file, needs a window
over the lines of those files.

Per-format rules:

* minilog: column header is the first line holding ``Date(``; cells date
  (year-month-day), time, temperature; UTC shifted by a ``(UTC±h)`` offset.
  Columns for position and depth are used if the header names them.
* seabird: body after ``start sample number``; cells temperature,
  pressure, ``dd Mon yyyy`` date, time; America/Halifax unless the start
  time line says UTC; depth from pressure at the header block's first
  latitude.
* hobo_events: body after the line holding ``Water Detect``; date-time at
  the header's fixed ``GMT ±hhmm`` offset; temperature; ``In``/``Out``
  markers drive ``inwater``.
* hobo_channels: body after ``#,Date-Time``; month/day/year date-time in
  America/Halifax; temperature in cell 3.
* staroddi: body after ``Date & Time``; month/day/year hour:minute in
  America/Halifax; its depth column is not kept.
* cts: first line names the columns (serial, date, time, temperature,
  depth, latitude, longitude); UTC; one series per serial number.
* generic: the line after the header block names date, time and
  temperature columns; the first date decides year-first or day-first;
  America/Halifax.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import blank_to_null, number, strip_ws, to_double
from tidewater.functions.geo import depth_from_pressure, fahrenheit_to_celsius, west_longitude
from tidewater.sources.files import first_index

# Zone of local wall times in files that do not name one.
LOCAL_ZONE = "America/Halifax"

# Rows whose gap is the recording rate, by format (1-based, in line order).
RATE_ROWS = {"seabird": (5, 6), "hobo_events": (5, 6), "hobo_channels": (5, 6),
             "staroddi": (5, 6), "cts": (1, 2), "generic": (1, 2)}

FORMATS = ("minilog", "seabird", "hobo_events", "hobo_channels", "staroddi", "cts", "generic")

# Layouts of wall-clock times; plain files have one of two, by their first date.
TIME_PATTERNS = {
    "minilog": ("yyyy-M-d H:m:s",), "cts": ("yyyy-M-d H:m:s",), "seabird": ("d MMM yyyy H:m:s",),
    "hobo_events": ("yyyy-M-d H:m:s", "yyyy-M-d H:m"), "hobo_channels": ("M/d/yyyy H:m:s", "M/d/yyyy H:m"),
    "staroddi": ("M/d/yyyy H:m", "M/d/yyyy H:m:s")}

READING_COLUMNS = ("file_id", "serial", "line_no", "format", "t_date", "temp", "depth_m",
                   "inwater")


def _fmt(name: str) -> Column:
    return F.col("format") == name


def _header_index() -> Column:
    """1-based index of the column-header line, by format (0 if not found)."""
    lines = F.col("lines")
    after_block = F.coalesce(F.col("block_end"), F.lit(0)) + 1
    return (
        F.when(_fmt("minilog"), first_index(lines, lambda l: l.contains("Date(")))
        .when(_fmt("seabird"), first_index(lines, lambda l: l.startswith("start sample number")))
        .when(_fmt("hobo_events"), first_index(lines, lambda l: l.contains("Water Detect")))
        .when(_fmt("hobo_channels"), first_index(lines, lambda l: l.startswith("#,Date-Time")))
        .when(_fmt("staroddi"), first_index(lines, lambda l: l.contains("Date & Time")))
        .when(_fmt("cts"), F.lit(1))
        .when(_fmt("generic"), after_block)
        .otherwise(F.lit(0))
    )


def _header_cells(header: Column, sep: Column) -> Column:
    return F.transform(F.split(header, sep), lambda x: F.lower(strip_ws(F.translate(x, '"', ""))))


def _column_index(cells: Column, pred) -> Column:
    """0-based index of the first header cell satisfying ``pred``, null if none."""
    i = first_index(cells, pred)
    return F.when(i > 0, i - 1)


def _first_block_latitude(lines: Column) -> Column:
    head = F.array_join(F.slice(lines, 1, 50), "\n")
    lat = F.regexp_extract(head, r"<LAT>([^\n]*?)</LAT>", 1)
    return to_double(F.split(lat, ",").getItem(0))


def file_properties(classified: DataFrame) -> DataFrame:
    """Add the per-file parsing properties of every classified logger file."""
    lines = F.col("lines")
    df = classified.where(F.col("format") != "unknown").withColumn("hdr_idx", _header_index())
    header = F.when(F.col("hdr_idx") > 0, F.get(lines, F.col("hdr_idx") - 1))
    # Lines before the body: the only place file-level tags are looked for.
    preamble = F.slice(lines, 1, F.greatest(F.col("hdr_idx"), F.lit(1)))
    df = df.withColumn("hdr", header).withColumn("preamble", preamble)
    sep = F.when(_fmt("seabird"), F.lit(",")).when(F.col("hdr").contains(","), F.lit(",")) \
        .otherwise(F.lit("\t"))
    df = df.withColumn("sep", sep)
    cells = _header_cells(F.col("hdr"), F.col("sep"))
    hdr = F.col("hdr")
    fahrenheit = (
        F.when(_fmt("seabird"), F.exists(F.col("preamble"), lambda l: l.contains("deg F")))
        .when(_fmt("cts"), F.lit(False))
        .otherwise(hdr.contains("°F") | hdr.contains("?F") | hdr.contains("*F"))
    )
    # Offset of local time from UTC, in minutes, for files with a fixed offset.
    minilog_h = F.regexp_extract(F.array_join(F.col("preamble"), "\n"), r"\(UTC([+-]\d+(?:\.\d+)?)\)", 1)
    gmt = r"GMT\s*([+-])(\d{1,2}):?(\d{2})"
    gmt_min = F.when(hdr.rlike(gmt), (
        F.when(F.regexp_extract(hdr, gmt, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.regexp_extract(hdr, gmt, 2).cast("int") * 60 + F.regexp_extract(hdr, gmt, 3).cast("int"))))
    offset_min = (
        F.when(_fmt("minilog"), F.coalesce(F.when(minilog_h != "", minilog_h.cast("double") * 60), F.lit(0.0)))
        .when(_fmt("hobo_events"), F.coalesce(gmt_min.cast("double"), F.lit(0.0)))
    )
    seabird_utc = F.exists(F.col("preamble"), lambda l: l.startswith("start time") & l.contains("UTC"))
    zone = (
        F.when(_fmt("seabird"), F.when(seabird_utc, F.lit("UTC")).otherwise(F.lit(LOCAL_ZONE)))
        .when(_fmt("hobo_channels") | _fmt("staroddi") | _fmt("generic"), F.lit(LOCAL_ZONE))
    )
    # Cell positions (0-based): fixed where a format has no column names, else by name.
    named = _fmt("cts") | _fmt("generic")

    def at(word: str) -> Column:
        return _column_index(cells, lambda x: x.contains(word))
    i_date = (F.when(named, at("date")).when(_fmt("seabird"), F.lit(2)).when(_fmt("hobo_channels"), F.lit(1))
              .otherwise(F.lit(0)))
    i_time = (F.when(named, at("time")).when(_fmt("minilog"), F.lit(1)).when(_fmt("seabird"), F.lit(3)))
    i_temp = (F.when(named, at("temp")).when(_fmt("minilog"), F.coalesce(at("temp"), F.lit(2))).when(_fmt("hobo_channels"), F.lit(2))
              .when(_fmt("seabird"), F.lit(0)).otherwise(F.lit(1)))
    df = df.select(
        "file_id", "path", "format", "has_header", "lines", "block_start", "block_end", "hdr_idx", "sep",
        fahrenheit.alias("fahrenheit"), offset_min.alias("offset_min"), zone.alias("zone"),
        F.when(_fmt("seabird"), _first_block_latitude(lines)).alias("file_lat"),
        i_date.alias("i_date"), F.when(i_time != i_date, i_time).alias("i_time"),
        i_temp.alias("i_temp"),
        F.when(_fmt("seabird"), F.lit(1)).alias("i_pressure"),
        F.when(_fmt("hobo_events"), F.lit(2)).alias("i_marker"),
        F.when(_fmt("cts"), at("serial_number")).alias("i_serial"),
        F.when(_fmt("cts") | _fmt("minilog"), at("depth")).alias("i_depth"),
        at("latitude").alias("i_lat"), at("longitude").alias("i_lon"),
    )
    # Generic files: the first non-null date cell decides year-first or day-first.
    def first_date(n_lines: Column) -> Column:
        body = F.slice(F.col("lines"), F.col("hdr_idx") + 1, F.greatest(n_lines, F.lit(1)))
        dates = F.transform(body, lambda l: blank_to_null(F.get(F.split(_unquoted(l), F.col("sep")), F.col("i_date"))))
        return F.get(F.filter(dates, lambda x: x.isNotNull()), 0)
    # Mostly among the first lines; the others are split only if it is not.
    first = F.coalesce(first_date(F.lit(20)), first_date(F.size("lines") - F.col("hdr_idx")))
    df = df.withColumn("first_date", F.when(_fmt("generic"), first))
    order = F.when(F.col("first_date").contains("-"), F.lit("ymd")).when(F.col("first_date").contains("/"), F.lit("dmy"))
    return df.withColumn("date_order", order).drop("first_date")


def _unquoted(line: Column) -> Column:
    """A line without double quotes; a line that has none is not copied."""
    return F.replace(line, F.lit('"'), F.lit(""))


def _cell(i: Column) -> Column:
    """Trimmed text of cell ``i`` of the current line; 'NA' and blank are null."""
    return blank_to_null(F.get(F.col("cells"), i))


def _parse_local(dt: Column, fmt: str) -> Column:
    """Wall-clock time of the date-time text ``dt``."""
    def parse(patterns):
        return F.coalesce(*[F.try_to_timestamp(dt, F.lit(p)) for p in patterns])
    if fmt != "generic":
        return parse(TIME_PATTERNS[fmt])
    return F.when(F.col("date_order") == "ymd", parse(("yyyy-M-d H:m:s", "yyyy-M-d H:m", "yyyy-M-d"))) \
        .when(F.col("date_order") == "dmy", parse(("d/M/yyyy H:m:s", "d/M/yyyy H:m", "d/M/yyyy")))


def body_rows(props: DataFrame, fmt: str) -> DataFrame:
    """Every body line of the files of one format, parsed to UTC time and Celsius.

    Keeps rows with a null time or temperature; ``complete`` drops those that are no readings.  Cell texts are separate columns first, so each is computed
    once per line.  ``lat`` and ``lon`` are the line's own position, ``column_depth`` a Minilog
    line's own depth; ``has_position`` and ``has_depth`` say whether the file has such columns.
    """
    exploded = props.where((F.col("format") == fmt) & (F.col("hdr_idx") > 0)).select(
        "*", F.posexplode("lines").alias("pos", "line")).drop("lines")
    rows = exploded.where(F.col("pos") + 1 > F.col("hdr_idx")).withColumn(
        "line_no", (F.col("pos") + 1).cast("long")).withColumn(
        "cells", F.split(_unquoted(F.col("line")), F.col("sep")))

    def cell(i: str, formats: tuple[str, ...] = ()) -> Column:
        return _cell(F.col(i)) if not formats or fmt in formats else F.lit(None).cast("string")
    texts = rows.select(
        "file_id", "path", "format", "line_no", "fahrenheit", "offset_min", "zone", "file_lat", "date_order",
        (F.col("i_lat").isNotNull() & F.col("i_lon").isNotNull()).alias("has_position"),
        (F.col("i_depth").isNotNull() & F.lit(fmt == "minilog")).alias("has_depth"),
        cell("i_date").alias("d_txt"), cell("i_time").alias("t_txt"), cell("i_temp").alias("temp_txt"),
        cell("i_pressure", ("seabird",)).alias("p_txt"), cell("i_marker", ("hobo_events",)).alias("marker"),
        cell("i_serial", ("cts",)).alias("serial"), cell("i_depth", ("cts", "minilog")).alias("depth_txt"),
        cell("i_lat").alias("lat_txt"), cell("i_lon").alias("lon_txt"))
    dt = F.when(F.col("t_txt").isNull(), F.col("d_txt")).otherwise(
        F.concat_ws(" ", F.col("d_txt"), F.col("t_txt")))
    typed = texts.withColumn("dt", dt).withColumn("local", _parse_local(F.col("dt"), fmt)) \
        .withColumn("raw_temp", number(F.col("temp_txt"))) \
        .withColumn("pressure", number(F.col("p_txt"))) \
        .withColumn("depth", number(F.col("depth_txt")))
    t_date, raw_temp, nothing = F.col("local"), F.col("raw_temp"), F.lit(None).cast("double")
    if fmt in ("minilog", "hobo_events"):
        t_date = F.timestamp_micros(F.unix_micros("local") - (F.col("offset_min") * 60_000_000).cast("long"))
    elif fmt != "cts":
        t_date = F.to_utc_timestamp("local", F.col("zone"))
    depth = {"seabird": depth_from_pressure(F.col("pressure"), F.col("file_lat")), "cts": F.col("depth")}.get(fmt, nothing)
    return typed.select(
        "file_id", "path", "format", "line_no", "serial", t_date.alias("t_date"),
        F.when(F.col("fahrenheit"), fahrenheit_to_celsius(raw_temp)).otherwise(raw_temp).alias("temp"), "pressure",
        depth.cast("double").alias("depth_m"), "marker", number(F.col("lat_txt")).alias("lat"),
        number(F.col("lon_txt")).alias("lon"), (F.col("depth") if fmt == "minilog" else nothing).alias("column_depth"),
        "has_position", "has_depth")


def flag_in_water(rows: DataFrame) -> DataFrame:
    """``inwater`` of HOBO water-detect lines: 1 from each In through its Out.

    An In with no Out runs to the end of the file; an Out before any In is
    0.  Only the lines of those files take part in the window, each file
    being one window partition.
    """
    prev = F.last(F.when(F.col("marker").isin("In", "Out"), F.col("marker")), ignorenulls=True).over(
        Window.partitionBy("file_id").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1))
    flag = F.when(F.col("marker") == "In", F.lit(1)).when(F.coalesce(prev, F.lit("")) == "In", F.lit(1)) \
        .otherwise(F.lit(0))
    return rows.withColumn("inwater", flag)


def parsed_lines(props: DataFrame, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Body lines of the given logger formats, stacked; each format is parsed by a plan of its own."""
    stacked = []
    for fmt in formats:
        rows = body_rows(props, fmt)
        stacked.append(flag_in_water(rows) if fmt == "hobo_events" else rows.withColumn("inwater", F.lit(None).cast("int")))
    return reduce(DataFrame.unionByName, stacked)


def complete(rows: DataFrame) -> DataFrame:
    """Lines that are readings: those with a time and, in HOBO (both kinds) and Star-Oddi files, a temperature.

    Where the lines are written first, apply this to what was written.  The planner moves it
    ahead of the parsing otherwise, so that every line is parsed twice.
    """
    return rows.where("t_date IS NOT NULL AND (temp IS NOT NULL OR format NOT IN ('hobo_events', 'hobo_channels', 'staroddi'))")


def readings(props: DataFrame, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Readings of the given logger formats, stacked (the samples table)."""
    return complete(parsed_lines(props, formats))


def union_readings(all_readings: DataFrame) -> DataFrame:
    """The samples table in its stored column order."""
    return all_readings.select(*READING_COLUMNS)


def resolve_position_depth(readings: DataFrame) -> DataFrame:
    """Replace ``lat``, ``lon`` and ``depth_m`` of readings by ``lat_dd``, ``lon_dd`` and ``depth_m``.

    ``h_lat, h_lon, h_depth`` come from the file's own header, ``d_lat, d_lon,
    d_depth`` from the deployment.  Where a file has a column its cell counts, blank or
    not: latitude and longitude together, CTS and Minilog depths, and the depth that
    Sea-Bird pressure gives.  Else a position is the header's, then the deployment's; a
    Minilog or plain file's depth is the deployment's, then the header's.  HOBO and
    Star-Oddi readings have no depth.
    """
    def position(own: str) -> Column:
        return F.when(F.col("has_position"), F.col(own)).otherwise(F.coalesce(f"h_{own}", f"d_{own}"))
    depth = F.when(_fmt("cts") | _fmt("seabird"), F.col("depth_m")).when(F.col("has_depth"), F.col("column_depth")).when(
        _fmt("minilog") | _fmt("generic"), F.coalesce("d_depth", "h_depth"))
    placed = readings.withColumns({"lat_dd": position("lat"), "lon_dd": west_longitude(position("lon")), "depth_m": depth})
    return placed.drop("lat", "lon", "has_position", "has_depth", "column_depth", "h_lat", "h_lon", "h_depth", "d_lat", "d_lon", "d_depth")


def series_extent(all_readings: DataFrame) -> DataFrame:
    """First and last reading time of each series, in file (line) order."""
    return all_readings.groupBy("file_id", "serial").agg(
        F.min_by("t_date", "line_no").alias("start_time"),
        F.max_by("t_date", "line_no").alias("end_time"),
        F.count(F.lit(1)).alias("n_readings"))


def sampling_interval(all_readings: DataFrame, props: DataFrame) -> DataFrame:
    """Recording rate per series as total ``HH:MM:SS``.

    The gap between two fixed rows of the series (by format), or for
    Minilog files the header's sample interval or period.
    """
    from tidewater.functions.dates import format_rate, rate_to_seconds, seconds_between
    first_of = F.lit(None).cast("int")
    for fmt, (a, _) in RATE_ROWS.items():
        first_of = F.when(_fmt(fmt), F.lit(a)).otherwise(first_of)
    # Only the first six rows of each series are needed: rank them by line.
    ranked = all_readings.select("file_id", "serial", "format", "line_no", "t_date").withColumn(
        "rn", F.row_number().over(Window.partitionBy("file_id", "serial").orderBy("line_no")))
    small = ranked.where(F.col("rn") <= 6).withColumn("first_row", first_of)
    gaps = small.groupBy("file_id", "serial", "format").agg(
        F.max(F.when(F.col("rn") == F.col("first_row"), F.col("t_date"))).alias("t_a"),
        F.max(F.when(F.col("rn") == F.col("first_row") + 1, F.col("t_date"))).alias("t_b"))
    header_rate = props.where(_fmt("minilog")).select(
        "file_id",
        rate_to_seconds(F.regexp_extract(
            F.array_join(F.slice(F.col("lines"), 1, F.greatest(F.col("hdr_idx"), F.lit(1))), "\n"),
            r"Sample (?:Interval|Period)\s*[:=]\s*([0-9: .]+)", 1)).alias("header_seconds"))
    out = gaps.join(header_rate, "file_id", "left")
    seconds = F.when(_fmt("minilog"), F.col("header_seconds")) \
        .otherwise(seconds_between(F.col("t_b"), F.col("t_a")))
    return out.select("file_id", "serial", format_rate(seconds).alias("recording_rate"))
