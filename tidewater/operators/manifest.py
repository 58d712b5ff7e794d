"""Deployments declared by users, and the windows cut from logger series.

A deployment comes from a file's header block (one per declared start
date) or from a worksheet row.  Its readings are the file's readings
inside a window: the declared window, the worksheet haul window, or a
reviewer's window snapped to real samples.

Windows are joined to readings on the file's key (an equi join) and the
time range is a filter, so a join never pairs readings with windows of
other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import blank_to_null, strip_ws, to_double
from tidewater.functions.geo import depth_factor, west_longitude
from tidewater.operators.sequence import number_in_order

# Layout of header-block dates: day/month/year, 'T', then the time.
HEADER_DATE_PATTERN = "d/M/yyyy'T'H:m:s"
# Layout of worksheet dates.
SHEET_DATE_PATTERN = "d/M/yyyy"
# Worksheet rows left out: notes holding this text, or project IDs holding this.
EXCLUDED_NOTE = "no FSRS"
EXCLUDED_PROJECT_PART = "was"
# Tag of a window cut to a reviewer's choice.
REVIEW_TAG = "Plot_Clicked_Filtered"
# Zone abbreviations written in headers for Atlantic time (Spark reads AST as
# Alaska and rejects ADT), mapped to the region they mean.
ZONE_ALIASES = {"AST": "America/Halifax", "ADT": "America/Halifax", "AST/ADT": "America/Halifax"}
# Fixed UTC offsets such as -03:00 are accepted as zones.
OFFSET_ZONE = r"^[+-]\d{2}:\d{2}$"


def known_zones(spark) -> DataFrame:
    """The IANA time-zone names: a fixed list of about 600 rows."""
    from zoneinfo import available_timezones
    names = sorted(available_timezones())
    if not names:
        raise RuntimeError("no time-zone data on this machine: install the tzdata package")
    return spark.createDataFrame([(z,) for z in names], "zone string")


def resolve_zone(df: DataFrame, col: str) -> DataFrame:
    """Replace zone text ``col`` by a zone Spark accepts, or null.

    Atlantic abbreviations map to America/Halifax; IANA names and fixed
    offsets pass; anything else becomes null (its times stay null) instead of
    failing the whole job.  The zone list has a fixed size, so it is broadcast.
    """
    alias = F.lit(None).cast("string")
    for short, zone in ZONE_ALIASES.items():
        alias = F.when(F.col(col) == short, F.lit(zone)).otherwise(alias)
    zones = F.broadcast(known_zones(df.sparkSession))
    out = df.join(zones, df[col] == zones["zone"], "left")
    resolved = F.coalesce(alias, F.col("zone"), F.when(F.col(col).rlike(OFFSET_ZONE), F.col(col)))
    return out.withColumn(col, resolved).drop("zone")


def first_arrivals(scanned: DataFrame, stored: DataFrame) -> DataFrame:
    """The earliest arrival of each path not already stored.

    Earliest is the smallest ``received_at``, then ``file_id``; later
    arrivals at a known path are ignored even if their content changed.
    ``stored`` is the main deployments table (its ``file_s`` paths).
    """
    known = stored.select(F.col("file_s").alias("path")).where(F.col("path").isNotNull()).distinct()
    fresh = scanned.join(known, "path", "left_anti")
    first = fresh.groupBy("path").agg(F.min(F.struct("received_at", "file_id")).alias("a"))
    return first.select("path", F.col("a.file_id").alias("file_id"),
                        F.col("a.received_at").alias("received_at"))


def skip_loaded_files(scanned: DataFrame, stored: DataFrame) -> DataFrame:
    """Scanned files whose exact path is not among the stored ``file_s``."""
    known = stored.select(F.col("file_s").alias("path")).where(F.col("path").isNotNull()).distinct()
    return scanned.join(known, "path", "left_anti").select("file_id", "path")


def explode_deployments(manifest: DataFrame, validity: DataFrame) -> DataFrame:
    """One declared deployment per start date of each valid header.

    Dates are day/month/year 'T' time in the header's zone, returned as UTC
    (null when the zone is unknown).
    Position and depth take the same entry of their lists (null beyond the
    list); depth is converted to metres and longitude forced west.
    """
    valid = manifest.join(validity.where(F.col("valid")).select("file_id"), "file_id", "left_semi")
    valid = resolve_zone(valid, "tz")
    exploded = valid.select("*", F.posexplode_outer("start_text").alias("pos", "start_entry"))
    j = F.coalesce(F.col("pos") + 1, F.lit(1)).cast("int")
    exploded = exploded.withColumn("j", j)

    def entry(arr: str) -> Column:
        return F.get(F.col(arr), F.col("j") - 1)

    def instant(text: Column) -> Column:
        local = F.try_to_timestamp(strip_ws(text), F.lit(HEADER_DATE_PATTERN))
        return F.to_utc_timestamp(local, F.col("tz"))

    depth = to_double(entry("depth_text")) * depth_factor(F.col("depth_units"))
    return exploded.select(
        "file_id", "j",
        instant(F.col("start_entry")).alias("start_time"),
        instant(entry("end_text")).alias("end_time"),
        entry("lat").alias("lat"),
        west_longitude(entry("lon")).alias("lon_w"),
        depth.alias("depth_m"),
    )


def _stored_numbers(stored: DataFrame) -> DataFrame:
    """(prefix, n) for every split of a stored pid into text plus trailing digits.

    A pid such as ``TST010`` yields (TST, 10), (TST0, 10) and (TST01, 0):
    every prefix it is "prefix followed only by digits" of.  The join with
    the new files' user IDs is then an exact equi join.
    """
    pid = F.col("pid")
    n_digits = F.length(F.regexp_extract(pid, r"(\d+)$", 1))
    splits = stored.where(pid.isNotNull() & (n_digits > 0)).select(
        pid, F.explode(F.sequence(F.lit(1), n_digits)).alias("k"))
    cut = F.length(pid) - F.col("k")
    return splits.select(
        F.expr("substring(pid, 1, length(pid) - k)").alias("prefix"),
        F.expr("try_cast(substring(pid, length(pid) - k + 1) as long)").alias("n"),
    ).where(cut >= 0).groupBy("prefix").agg(F.max("n").alias("base"))


def allocate_project_ids(arrivals: DataFrame, manifest: DataFrame, validity: DataFrame,
                         stored: DataFrame) -> DataFrame:
    """Project ID of each new valid header file: user ID plus the next number.

    Numbers continue after the largest number already stored for exactly
    that prefix; files of one prefix are numbered by path, then file ID,
    and padded to at least three digits.
    """
    files = arrivals.select("file_id", "path").join(
        manifest.select("file_id", "user_id"), "file_id").join(
        validity.where(F.col("valid")).select("file_id"), "file_id", "left_semi")
    bases = _stored_numbers(stored).withColumnRenamed("prefix", "user_id")
    files = files.join(bases, "user_id", "left")
    # Skew-safe numbering: one user may own a large share of the files.
    ranked = number_in_order(files, ["user_id"], ["path", "file_id"], "rank")
    n = F.coalesce(F.col("base"), F.lit(0)) + F.col("rank")
    return ranked.select("file_id", F.format_string("%s%03d", F.col("user_id"), n).alias("pid"))


def load_rejects(arrivals: DataFrame, classified: DataFrame, validity: DataFrame) -> DataFrame:
    """Files a folder load refuses, with the first reason that applies."""
    c = arrivals.select("file_id", "path").join(
        classified.select("file_id", "format", "has_header"), "file_id")
    c = c.join(validity.select("file_id", "valid", F.col("reason").alias("header_reason")),
               "file_id", "left")
    reason = (F.when(F.col("format") == "unknown", F.lit("unknown_format"))
              .when(~F.col("has_header") & (F.col("format") != "cts"), F.lit("no_header"))
              .when(~F.coalesce(F.col("valid"), F.lit(True)), F.col("header_reason")))
    return c.select("path", "file_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def declared_windows(deployments: DataFrame, pids: DataFrame) -> DataFrame:
    """Declared deployments of files with a project ID, keyed ``<pid>-<j>``."""
    d = deployments.join(pids, "file_id")
    return d.select("file_id", "j", F.concat_ws("-", "pid", F.col("j").cast("string")).alias("t_uid"),
                    "start_time", "end_time", "lat", "lon_w", "depth_m")


def expanded_end(start: Column, end: Column) -> Column:
    """A zero-length window becomes 24 hours long."""
    return F.when(start == end, start + F.expr("INTERVAL 24 HOURS")).otherwise(end)


def trim_to_windows(readings: DataFrame, windows: DataFrame, expand: bool = True) -> DataFrame:
    """Readings of each window's file inside the window, both ends inclusive.

    ``windows`` has ``t_uid, file_id, start_time, end_time``.  With
    ``expand``, equal ends make a 24-hour window.  Each window is tested on
    its own, so overlapping windows each keep the shared readings.
    """
    w = windows.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        "t_uid", "file_id", F.col("start_time").alias("w_start"),
        (expanded_end(F.col("start_time"), F.col("end_time")) if expand else F.col("end_time"))
        .alias("w_end"))
    joined = readings.join(w, "file_id")
    return joined.where(F.col("t_date").between(F.col("w_start"), F.col("w_end"))).drop("w_start", "w_end")


def declared_window_counts(windows: DataFrame, trimmed: DataFrame) -> DataFrame:
    """Readings inside each declared window, and whether the window is usable."""
    counts = trimmed.groupBy("t_uid").agg(
        F.count(F.lit(1)).alias("n"), F.min("t_date").alias("first_time"),
        F.max("t_date").alias("last_time"))
    out = windows.select("t_uid", "file_id").join(counts, "t_uid", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("t_uid", "file_id", n.alias("n_in_window"), (n > 0).alias("usable"),
                      "first_time", "last_time")


SHEET_TEXT = ("location", "project", "recorder_type", "recorder_id", "recording_rate", "port",
              "file_name", "units_for_temp", "qaqc", "notes")


def worksheet_manifest(sheet: DataFrame) -> DataFrame:
    """Worksheet rows as typed deployments, numbered per project ID.

    Numbering counts every row of the project in sheet order, including
    rows then dropped for their notes or project ID.
    """
    pid = blank_to_null(F.col("project_id"))
    numbered = sheet.withColumn("pid", pid).withColumn(
        "n", F.row_number().over(Window.partitionBy("pid").orderBy("row_no")))

    def date(c: str) -> Column:
        return F.try_to_timestamp(blank_to_null(F.col(c)), F.lit(SHEET_DATE_PATTERN))

    typed = numbered.select(
        F.concat(F.col("pid"), F.lit("-"), F.col("n").cast("string")).alias("m_uid"), "pid",
        *[blank_to_null(F.col(c)).alias(c) for c in ("location", "project", "recorder_type",
                                                      "recorder_id")],
        date("start_date").alias("start_date"), date("end_date").alias("end_date"),
        *[blank_to_null(F.col(c)).alias(c) for c in ("recording_rate", "port", "file_name")],
        to_double(F.col("lat_dd")).alias("lat"), to_double(F.col("lon_dd")).alias("lon"),
        to_double(F.col("observed_depth")).alias("observed_depth"),
        *[blank_to_null(F.col(c)).alias(c) for c in ("units_for_temp", "qaqc", "notes")],
        date("haul_date_start").alias("haul_date_start"),
        date("haul_date_end").alias("haul_date_end"),
    )
    keep = ~F.coalesce(F.col("notes").contains(EXCLUDED_NOTE), F.lit(False)) \
        & ~F.coalesce(F.col("pid").contains(EXCLUDED_PROJECT_PART), F.lit(False))
    return typed.where(keep)


def earliest_arrival(logger_files: DataFrame) -> DataFrame:
    """Each path with the file ID of its first arrival."""
    return logger_files.groupBy("path").agg(
        F.min(F.struct("received_at", "file_id")).alias("a")
    ).select("path", F.col("a.file_id").alias("file_id"))


def match_raw_files(sheet: DataFrame, logger_files: DataFrame, pid_lengths) -> DataFrame:
    """The raw file of each worksheet deployment: named path, else a pid search.

    The search is an equi join: every path is cut into its substrings of
    each length a project ID has (``pid_lengths``, a handful of values), so
    "path contains pid" becomes "some substring equals pid".  Paths ending
    ``.csv`` are preferred, then the first path in order.
    """
    paths = earliest_arrival(logger_files)
    named = sheet.select("m_uid", "pid", F.col("file_name").alias("path")).join(paths, "path")
    named = named.select("m_uid", "file_id", "path", F.lit("named").alias("match_kind"))
    rest = sheet.select("m_uid", "pid").join(named.select("m_uid"), "m_uid", "left_anti")
    subs = paths.select("path", "file_id", F.lit("").alias("pid")).where(F.lit(False))
    for n in sorted(pid_lengths):
        part = paths.select("path", "file_id", F.explode(F.sequence(
            F.lit(1), F.greatest(F.length("path") - n + 1, F.lit(1)))).alias("at")).select(
            "path", "file_id", F.expr(f"substring(path, at, {n})").alias("pid"))
        subs = subs.unionByName(part)
    cands = rest.join(subs.distinct(), "pid")
    best = cands.groupBy("m_uid").agg(F.min(F.struct(
        (~F.col("path").endswith(".csv")).alias("not_csv"), "path", "file_id")).alias("b"))
    searched = best.select("m_uid", F.col("b.file_id").alias("file_id"), F.col("b.path").alias("path"),
                           F.lit("search").alias("match_kind"))
    found = named.unionByName(searched)
    missing = sheet.select("m_uid").join(found.select("m_uid"), "m_uid", "left_anti").select(
        "m_uid", F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("string").alias("path"),
        F.lit("missing").alias("match_kind"))
    return found.unionByName(missing)


def resolve_review_windows(reviews: DataFrame, known_uids: DataFrame) -> DataFrame:
    """One reviewer window per known deployment: the latest complete review.

    Latest is the largest ``reviewed_at``, then ``review_id``; reversed ends
    are swapped.
    """
    r = reviews.where(F.col("end_time").isNotNull()).join(
        known_uids.select(F.col("m_uid").alias("uid")), "uid", "left_semi")
    latest = r.groupBy("uid").agg(F.max(F.struct("reviewed_at", "review_id", "start_time",
                                                 "end_time")).alias("r"))
    s, e = F.col("r.start_time"), F.col("r.end_time")
    return latest.select("uid", F.col("r.review_id").alias("review_id"),
                         F.least(s, e).alias("start_time"), F.greatest(s, e).alias("end_time"))


def apply_review_windows(readings: DataFrame, windows: DataFrame, matches: DataFrame) -> DataFrame:
    """Each reviewed deployment's file cut to the reviewer's window.

    Both ends snap to the file's nearest reading time (ties to the earlier
    one); the cut covers the whole file, never expanded.
    """
    w = windows.join(matches.where(F.col("file_id").isNotNull()).select(
        F.col("m_uid").alias("uid"), "file_id"), "uid")
    times = readings.select("file_id", "t_date").distinct()
    pairs = times.join(w, "file_id")

    def nearest(target: str) -> Column:
        gap = F.abs(F.unix_micros("t_date") - F.unix_micros(target))
        return F.min(F.struct(gap.alias("gap"), F.col("t_date").alias("t"))).getField("t")
    snapped = pairs.groupBy("uid", "file_id").agg(
        nearest("start_time").alias("start_time"), nearest("end_time").alias("end_time"))
    cut = trim_to_windows(readings, snapped.withColumnRenamed("uid", "t_uid"), expand=False)
    return cut.withColumn("qaqc_tag", F.lit(REVIEW_TAG))
