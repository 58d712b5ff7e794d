"""Jobs over the logger archive and over files that arrived more than once.

Both parse only the files they need: the files are chosen by path first, and
the reading chain then runs on those alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.geo import west_longitude
from tidewater.operators import manifest as mf
from tidewater.operators.store import Store
from tidewater.plans.loggers import LoggerChain
from tidewater.session import materialize, run_dir
from tidewater.sources import files as fl
from tidewater.sources.tables import read_table

CTS = "CTS"


def compare_reuploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading only the first arrival of a path misses.

    One row per path that arrived more than once: its first and last arrival,
    whether their bytes are equal, and how many readings the last one lost and
    gained.  Readings are compared as a bag, whatever line they stand on.
    """
    files = read_table(spark, tables_dir, "logger_files")
    arrival = F.struct("received_at", "file_id", F.sha2("content", 256).alias("digest"))
    paths = (fl.considered(files).groupBy("path")
             .agg(F.count(F.lit(1)).alias("n"), F.min(arrival).alias("first"), F.max(arrival).alias("last"))
             .where("n > 1"))
    paths = materialize(spark, paths.select(
        "path", F.col("first.file_id").alias("first_file_id"), F.col("last.file_id").alias("last_file_id"),
        (F.col("first.digest") == F.col("last.digest")).alias("same_content")), "reuploads")
    ends = paths.select("path", F.explode(F.array(
        F.struct(F.col("first_file_id").alias("file_id"), F.lit(1).alias("is_first")),
        F.struct(F.col("last_file_id").alias("file_id"), F.lit(0).alias("is_first")))).alias("e")).select("path", "e.*")
    chain = LoggerChain(spark, tables_dir, logger_files=files.join(ends, "file_id", "left_semi"))
    alike = chain.readings.select("file_id", "serial", "t_date", "temp").join(ends, "file_id").groupBy("path", "serial", "t_date", "temp").agg(
        F.sum("is_first").alias("first"), F.sum(1 - F.col("is_first")).alias("last"))
    counts = {"n_first": F.col("first"), "n_last": F.col("last"),
              "n_removed": F.greatest(F.col("first") - F.col("last"), F.lit(0)),
              "n_added": F.greatest(F.col("last") - F.col("first"), F.lit(0))}
    totals = alike.groupBy("path").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    return paths.join(totals, "path", "left").fillna(0, list(counts))


def cts_files(codes: DataFrame, files: DataFrame) -> DataFrame:
    """The file of each CTS ``code``: the first path that holds ``CTS``, any one character and the code.

    Whatever follows such a mark in a path is cut into all its beginnings, so
    the search is an equi join.  Of several arrivals the earliest counts.
    """
    paths = mf.earliest_arrival(files)
    marks = F.filter(F.sequence(F.lit(1), F.greatest(F.length("path"), F.lit(1))),
                     lambda i: F.substring("path", i, len(CTS)) == CTS)
    rest = paths.select("path", "file_id", F.explode(marks).alias("at")).select(
        "path", "file_id", F.expr(f"substring(path, at + {len(CTS) + 1})").alias("rest")).where("rest <> ''")
    begun = rest.select("path", "file_id", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("rest")), lambda n: F.substring("rest", 1, n))).alias("code"))
    found = begun.join(codes.distinct(), "code").groupBy("code").agg(F.min(F.struct("path", "file_id")).alias("f"))
    return found.select("code", "f.file_id")


def load_cts_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of each CTS deployment's own logger, out of files that many loggers share.

    The worksheet names the file by port and the logger by recorder ID.  Every
    reading of that logger is returned and marked as in or out of the haul
    window (null without one).  Deployments whose file is not in the archive
    are written to the rejects table of a new store.
    """
    files = read_table(spark, tables_dir, "archive_files")
    code = F.when(F.contains("port", F.lit(CTS)), F.expr(f"substring(port, locate('{CTS}', port) + {len(CTS)})"))
    sheet = mf.worksheet_manifest(read_table(spark, tables_dir, "archive_sheet")).where(
        F.contains("project", F.lit(CTS))).withColumn("code", F.nullif(code, F.lit("")))
    matched = cts_files(sheet.where("code is not null").select("code"), files)
    sheet = materialize(spark, sheet.join(matched, "code", "left"), "cts-deployments")
    Store(spark, run_dir(spark, "cts-load")).write_rejects(
        sheet.where("file_id is null").select("m_uid", F.lit("no_raw_file").alias("reason")))

    chain = LoggerChain(spark, tables_dir, logger_files=files.join(sheet, "file_id", "left_semi"))
    own = sheet.select(F.col("m_uid").alias("t_uid"), "file_id", F.col("recorder_id").alias("serial"),
                       F.col("haul_date_start").alias("start"),
                       mf.expanded_end(F.col("haul_date_start"), F.col("haul_date_end")).alias("end"))
    readings = chain.readings.where(F.col("format") == "cts").join(own, ["file_id", "serial"])
    inside = F.when(F.col("start").isNotNull() & F.col("end").isNotNull(), F.col("t_date").between(F.col("start"), F.col("end")))
    return readings.select("t_uid", "file_id", "line_no", "t_date", "temp", "depth_m", F.col("lat").alias("lat_dd"),
                           west_longitude(F.col("lon")).alias("lon_dd"), inside.alias("in_window"))
