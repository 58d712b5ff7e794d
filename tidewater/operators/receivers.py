"""Acoustic-receiver exports: dates, deployments, temperature readings.

A receiver export is a long table: one row per line of a 14-column CSV, with
many stations, deployments and measurement kinds mixed together.  These
operators turn it into deployments and readings-table rows.

Every grouping here is an aggregation (partial, map-side combined) rather
than a window over a station, because one station may hold a large share of
all rows; small per-file and per-deployment results are joined back behind
a counted broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import (
    DATE_ORDERS, format_rate, parse_by_order, parse_ordered_date, seconds_between, without_time,
)
from tidewater.operators.joins import join_null_safe
from tidewater.session import materialize

DATE_COLUMNS = ("date", "deploy_date", "recover_date")

# Receiver channels that carry water temperature, matched exactly.
TEMPERATURE_CHANNELS = ("Temperature", "Average temperature", "ambient_mean_deg_c",
                        "ambient_deg_c", "internal_deg_c")

# A station with more distinct deploy dates than this in one file is collapsed.
MAX_DEPLOY_DATES = 50

# Days cut from each end of a receiver deployment.
BUFFER_DAYS = 1

# (location, project label) rules, in the order they are applied; the last
# rule that matches wins.  Each is (column, substring, lower-case first).
LABEL_RULES = (
    ("station_name", "CBS", False, "Cabot Strait", "OTN Cabot Strait"),
    ("station_name", "HFX", False, "South of Halifax", "OTN Halifax"),
    ("project", "hfx", False, "South of Halifax", "OTN Halifax"),
    ("project", "cbs", False, "Cabot Strait", "OTN Cabot Strait"),
    ("project", "sabmpa", True, "SABMPA", "SABMPA"),
    ("catalognumber", "V2LSCF", False, "SABMPA", "V2LSCF"),
)

DEPLOYMENT_KEY = ("export_path", "station_name", "effective_deploy_time")


def date_order_counts(rx: DataFrame) -> DataFrame:
    """Per export file and date column, how many values each field order reads.

    Counts of several batches of rows may be added up.  Rows are counted by day first, and
    each day is read once in every order: a file has far fewer days than rows.
    """
    stacked = rx.select(
        "export_path",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), without_time(F.col(c)).alias("day"))
            for c in DATE_COLUMNS
        ])).alias("kv"),
    ).select("export_path", "kv.column_name", "kv.day")
    days = stacked.groupBy("export_path", "column_name", "day").agg(F.count(F.lit(1)).alias("n"))
    return days.groupBy("export_path", "column_name").agg(*[
        F.sum(F.when(parse_ordered_date(F.col("day"), o).isNotNull(), F.col("n")).otherwise(F.lit(0))).alias(o)
        for o in DATE_ORDERS
    ])


def most_read_order(counts: DataFrame) -> DataFrame:
    """Per export file and date column, the field order that reads most values.

    Ties go day-first, then month-first, then year-first, and are flagged.
    Returns ``export_path, column_name, date_order, matches, tied``.
    """
    best = F.greatest(*[F.col(o) for o in DATE_ORDERS])
    order = F.lit(None).cast("string")
    for o in reversed(DATE_ORDERS):
        order = F.when(F.col(o) == best, F.lit(o)).otherwise(order)
    n_best = sum((F.col(o) == best).cast("int") for o in DATE_ORDERS)
    return counts.select(
        "export_path", "column_name",
        F.when(best > 0, order).alias("date_order"),
        best.cast("long").alias("matches"),
        ((best > 0) & (n_best > 1)).alias("tied"),
    )


def vote_datetime_format(rx: DataFrame) -> DataFrame:
    """The field order of each export file's date columns, by a vote of its rows."""
    return most_read_order(date_order_counts(rx))


def file_date_orders(votes: DataFrame) -> DataFrame:
    """One row per export file with the voted order of each date column."""
    return votes.groupBy("export_path").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("date_order"))).alias(f"{c}_order")
        for c in DATE_COLUMNS
    ])


def parse_receiver_dates(rx: DataFrame, votes: DataFrame | None = None) -> DataFrame:
    """Add ``reading_time``, ``deploy_time`` and ``recover_time`` to every row.

    A reading date without a time becomes 12:00 that day; deploy and recover
    dates without a time stay at midnight.  All other columns are kept.
    """
    if votes is None:
        votes = vote_datetime_format(rx)
    orders = file_date_orders(votes)
    joined = rx.join(orders, "export_path", "left")
    return joined.select(
        *rx.columns,
        parse_by_order(F.col("date"), F.col("date_order"), 12).alias("reading_time"),
        parse_by_order(F.col("deploy_date"), F.col("deploy_date_order")).alias("deploy_time"),
        parse_by_order(F.col("recover_date"), F.col("recover_date_order")).alias("recover_time"),
    )


def deploy_date_stats(parsed: DataFrame) -> DataFrame:
    """Distinct deploy times and the earliest one, per export file and station."""
    return parsed.groupBy("export_path", "station_name").agg(
        F.countDistinct("deploy_time").alias("n_deploy_dates"),
        F.min("deploy_time").alias("min_deploy_time"),
    )


def collapse_deploy_dates(parsed: DataFrame, stats: DataFrame | None = None,
                          limit: int = MAX_DEPLOY_DATES) -> DataFrame:
    """Give stations with more than ``limit`` deploy dates in a file one date.

    Adds ``n_deploy_dates``, ``collapsed`` and ``effective_deploy_time``.
    Runs over all channels, before the temperature filter.  ``stats`` is
    ``deploy_date_stats(parsed)``, possibly already written.
    """
    if stats is None:
        stats = deploy_date_stats(parsed)
    out = join_null_safe(parsed, stats, ["export_path", "station_name"], "left")
    collapsed = F.col("n_deploy_dates") > limit
    return out.withColumn("collapsed", collapsed).withColumn(
        "effective_deploy_time",
        F.when(collapsed, F.col("min_deploy_time")).otherwise(F.col("deploy_time")),
    ).drop("min_deploy_time")


def temperature_readings(collapsed: DataFrame,
                         channels=TEMPERATURE_CHANNELS) -> DataFrame:
    """Temperature-channel rows, one per (deployment, time, receiver).

    The row with the smallest line number wins, whatever its channel or
    value; rows without a reading time are dropped.  ``temp`` is ``data``.
    """
    kept = collapsed.where(F.col("description").isin(*channels) & F.col("reading_time").isNotNull())
    payload = ["line_no", "description", "data", "recover_time", "project",
               "rcv_serial_no", "dep_lat", "dep_long", "catalognumber"]
    first = kept.groupBy(*DEPLOYMENT_KEY, "reading_time", "receiver").agg(
        F.min(F.struct(*payload)).alias("r"))
    return first.select(
        "export_path", F.col("r.line_no").alias("line_no"), "station_name", "receiver",
        "effective_deploy_time", "reading_time", F.col("r.recover_time").alias("recover_time"),
        F.col("r.description").alias("description"), F.col("r.data").alias("temp"),
        F.col("r.project").alias("project"), F.col("r.rcv_serial_no").alias("rcv_serial_no"),
        F.col("r.dep_lat").alias("dep_lat"), F.col("r.dep_long").alias("dep_long"),
        F.col("r.catalognumber").alias("catalognumber"),
    )


def label_deployments(rx: DataFrame) -> DataFrame:
    """Location and project label per (station, project, catalog) by substring rules.

    The rules are folded in order, each later rule wrapping the earlier ones,
    so the last rule that matches wins; a null never matches.
    """
    combos = rx.select("station_name", "project", "catalognumber").distinct()
    label = F.lit(None).cast("struct<location:string,project_label:string>")
    for col, sub, lower, loc, proj in LABEL_RULES:
        value = F.lower(F.col(col)) if lower else F.col(col)
        hit = F.coalesce(value.contains(sub), F.lit(False))
        label = F.when(hit, F.struct(F.lit(loc).alias("location"),
                                     F.lit(proj).alias("project_label"))).otherwise(label)
    return combos.select("station_name", "project", "catalognumber",
                         label.location.alias("location"),
                         label.project_label.alias("project_label"))


def split_compound_fields(rx: DataFrame) -> DataFrame:
    """Recorder type and serial of each distinct receiver name."""
    names = rx.select("receiver").where(F.col("receiver").isNotNull()).distinct()
    has_dash = F.instr("receiver", "-") > 0
    return names.select(
        "receiver",
        F.substring_index("receiver", "-", 1).alias("recorder_type"),
        F.when(has_dash, F.expr("substring(receiver, instr(receiver, '-') + 1)")).alias("recorder_serial"),
    )


def receiver_deployments(readings: DataFrame) -> DataFrame:
    """One row per deployment: attributes, span, recording rate, reading count.

    Attributes come from the earliest reading; the end is the latest recovery
    date unless any row lacks one, then the latest reading.  The rate is the
    gap between the first two readings in (time, line) order.
    """
    first = F.min(F.struct("reading_time", "line_no", "project", "receiver", "rcv_serial_no",
                           "dep_lat", "dep_long", "catalognumber"))
    agg = readings.groupBy(*DEPLOYMENT_KEY).agg(
        first.alias("f"),
        F.min("reading_time").alias("first_reading"),
        F.max("reading_time").alias("last_reading"),
        F.max("recover_time").alias("last_recover"),
        F.count_if(F.col("recover_time").isNull()).alias("n_no_recover"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    # One row per deployment, written so the lookup below broadcasts it rather
    # than shuffling every reading by a possibly hot deployment key.
    agg = materialize(readings.sparkSession, agg, "deployment-summary")
    # Second reading per deployment: the smallest (time, line) after the first.
    firsts = agg.select(*DEPLOYMENT_KEY, F.col("f.reading_time").alias("t1"),
                        F.col("f.line_no").alias("l1"))
    later = join_null_safe(readings.select(*DEPLOYMENT_KEY, "reading_time", "line_no"),
                           firsts, list(DEPLOYMENT_KEY))
    second = later.where(
        (F.col("reading_time") > F.col("t1"))
        | ((F.col("reading_time") == F.col("t1")) & (F.col("line_no") > F.col("l1")))
    ).groupBy(*DEPLOYMENT_KEY).agg(
        F.min("reading_time").alias("t2"), F.first("t1").alias("t1"))
    gaps = second.select(*DEPLOYMENT_KEY,
                         format_rate(seconds_between(F.col("t2"), F.col("t1"))).alias("recording_rate"))
    out = join_null_safe(agg, gaps, list(DEPLOYMENT_KEY), "left")
    return out.select(
        *DEPLOYMENT_KEY,
        F.col("f.project").alias("project"), F.col("f.receiver").alias("receiver"),
        F.col("f.rcv_serial_no").alias("rcv_serial_no"), F.col("f.dep_lat").alias("dep_lat"),
        F.col("f.dep_long").alias("dep_long"), F.col("f.catalognumber").alias("catalognumber"),
        F.coalesce("effective_deploy_time", "first_reading").alias("start_time"),
        F.when(F.col("n_no_recover") > 0, F.col("last_reading"))
         .otherwise(F.col("last_recover")).alias("end_time"),
        "recording_rate", "n_readings",
    )


def stored_station_counts(store_meta: DataFrame) -> DataFrame:
    """Number of stored deployments per station: ``m_uid`` minus its ``-<n>``."""
    return store_meta.select(
        F.regexp_replace("m_uid", r"-\d+$", "").alias("station_name")
    ).groupBy("station_name").agg(F.count(F.lit(1)).alias("n_stored"))


def buffer_windows(deployments: DataFrame, readings: DataFrame,
                   store_meta: DataFrame, days: int = BUFFER_DAYS) -> DataFrame:
    """Cut ``days`` off both ends, drop empty deployments, number the rest.

    Numbers continue each station's stored count, ordered by start time,
    export path, then deploy time (nulls last); dropped deployments take no
    number.  Returns the deployment key, ``m_uid``, the window and
    ``n_in_window``.
    """
    win = deployments.select(
        *DEPLOYMENT_KEY,
        "start_time",
        (F.col("start_time") + F.expr(f"INTERVAL {days} DAYS")).alias("window_start"),
        (F.col("end_time") - F.expr(f"INTERVAL {days} DAYS")).alias("window_end"),
    ).where(F.col("window_end") > F.col("window_start"))
    inside = join_null_safe(readings.select(*DEPLOYMENT_KEY, "reading_time"), win,
                            list(DEPLOYMENT_KEY))
    counted = inside.where(F.col("reading_time").between(F.col("window_start"), F.col("window_end"))) \
        .groupBy(*DEPLOYMENT_KEY).agg(F.count(F.lit(1)).alias("n_in_window"))
    kept = join_null_safe(win, counted, list(DEPLOYMENT_KEY))
    stored = stored_station_counts(store_meta)
    kept = kept.join(stored, "station_name", "left")
    rank = F.row_number().over(
        Window.partitionBy("station_name").orderBy(
            "start_time", "export_path", F.col("effective_deploy_time").asc_nulls_last()))
    return kept.select(
        F.concat(F.col("station_name"), F.lit("-"),
                 (F.coalesce("n_stored", F.lit(0)) + rank).cast("string")).alias("m_uid"),
        "export_path", "station_name", "effective_deploy_time", "window_start", "window_end",
        F.col("n_in_window").cast("long").alias("n_in_window"),
    )


def receiver_readings(readings: DataFrame, windows: DataFrame) -> DataFrame:
    """Readings-table rows: temperature readings inside their kept window.

    Keeps ``export_path`` and ``line_no`` so later jobs can identify each
    reading; ``readings_table_columns`` drops them.
    """
    joined = join_null_safe(
        readings, windows.select(*DEPLOYMENT_KEY, "m_uid", "window_start", "window_end"),
        list(DEPLOYMENT_KEY))
    return joined.where(
        F.col("reading_time").between(F.col("window_start"), F.col("window_end"))
    ).select(
        "export_path", "line_no",
        F.col("m_uid").alias("t_uid"), F.col("reading_time").alias("t_date"),
        F.col("dep_lat").alias("lat_dd"), F.col("dep_long").alias("lon_dd"),
        "temp", F.lit(None).cast("double").alias("depth_m"),
        F.lit(None).cast("int").alias("inwater"),
    )


READINGS_COLUMNS = ("t_uid", "t_date", "lat_dd", "lon_dd", "temp", "depth_m", "inwater")


def readings_table_columns(df: DataFrame) -> DataFrame:
    """Project onto the stored readings schema."""
    return df.select(*READINGS_COLUMNS)


DEPLOYMENT_COLUMNS = (
    "m_uid", "pid", "project", "location", "recorder_type", "recorder_id", "start_date",
    "end_date", "recording_rate", "port", "file_s", "m_lat_dd", "m_lon_dd",
    "observed_depth_meters", "units_for_temp", "qaqc", "notes", "haul_date_start",
    "haul_date_end",
)

RECEIVER_QAQC = "Temp_Only One_Day_Buffer_Exclusion"


def receiver_deployment_rows(windows: DataFrame, deployments: DataFrame,
                             labels: DataFrame) -> DataFrame:
    """Stored deployment rows (19 columns) for kept receiver deployments."""
    d = join_null_safe(windows, deployments, list(DEPLOYMENT_KEY))
    d = join_null_safe(d, labels, ["station_name", "project", "catalognumber"], "left")
    return d.select(
        "m_uid", F.col("station_name").alias("pid"),
        F.col("project_label").alias("project"), "location",
        F.substring_index("receiver", "-", 1).alias("recorder_type"),
        F.col("rcv_serial_no").alias("recorder_id"),
        F.col("start_time").alias("start_date"), F.col("end_time").alias("end_date"),
        "recording_rate", F.lit(None).cast("string").alias("port"),
        F.col("export_path").alias("file_s"),
        F.col("dep_lat").alias("m_lat_dd"), F.col("dep_long").alias("m_lon_dd"),
        F.lit(None).cast("double").alias("observed_depth_meters"),
        F.lit("Celsius").alias("units_for_temp"), F.lit(RECEIVER_QAQC).alias("qaqc"),
        F.lit(None).cast("string").alias("notes"),
        F.col("window_start").alias("haul_date_start"),
        F.col("window_end").alias("haul_date_end"),
    )
