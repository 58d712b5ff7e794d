"""The readings and deployments store, with a staged twin for trial loads.

A store is a folder with two sides, ``main`` and ``staged``.  Each holds the tables
``readings`` (by year and month of ``t_date``), ``deployments``, ``uids`` (the deployment
keys that readings exist for) and ``rejects`` (what loads refused, and why).  A load
publishes all of them together (see ``tidewater.operators.ledger``).

Main deployments may also include rows that already exist elsewhere (``main_base``, such as
an existing deployments table), so a new store can start from them.

Appends skip deployment keys that a table already has, so running a load or a promotion
again adds nothing.  The keys come from ``uids``; stored readings are not read for that.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from tidewater.operators.ledger import Ledger

READINGS_SCHEMA = StructType([
    StructField("t_uid", StringType()), StructField("t_date", TimestampType()),
    StructField("lat_dd", DoubleType()), StructField("lon_dd", DoubleType()),
    StructField("temp", DoubleType()), StructField("depth_m", DoubleType()),
    StructField("inwater", IntegerType()),
])

DEPLOYMENTS_SCHEMA = StructType([
    StructField("m_uid", StringType()), StructField("pid", StringType()),
    StructField("project", StringType()), StructField("location", StringType()),
    StructField("recorder_type", StringType()), StructField("recorder_id", StringType()),
    StructField("start_date", TimestampType()), StructField("end_date", TimestampType()),
    StructField("recording_rate", StringType()), StructField("port", StringType()),
    StructField("file_s", StringType()), StructField("m_lat_dd", DoubleType()),
    StructField("m_lon_dd", DoubleType()), StructField("observed_depth_meters", DoubleType()),
    StructField("units_for_temp", StringType()), StructField("qaqc", StringType()),
    StructField("notes", StringType()), StructField("haul_date_start", TimestampType()),
    StructField("haul_date_end", TimestampType()),
])

REJECTS_SCHEMA = StructType([
    StructField("m_uid", StringType()), StructField("file_id", LongType()),
    StructField("path", StringType()), StructField("reason", StringType()),
])

UIDS_SCHEMA = StructType([StructField("t_uid", StringType())])

READINGS_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)
DEPLOYMENTS_COLUMNS = tuple(f.name for f in DEPLOYMENTS_SCHEMA.fields)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` onto ``schema`` (missing columns become null)."""
    cols = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def pid_of_uid() -> Column:
    """The project ID or station in the deployment key ``<pid>-<n>`` of a reading."""
    return F.regexp_replace("t_uid", r"-\d+$", "")


@dataclass
class Store:
    spark: SparkSession
    root: str
    main_base: DataFrame | None = None

    def _side(self, staged: bool) -> Ledger:
        return Ledger(self.spark, f"{self.root.rstrip('/')}/{'staged' if staged else 'main'}")

    def readings(self, staged: bool = False, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """Stored readings, if asked only those from ``start`` to ``end``, both inclusive (UTC).

        Only the months that the range touches are opened.
        """
        months, times = F.col("year") * 12 + F.col("month"), F.lit(True)
        for at, later in ((start, True), (end, False)):
            if at is not None:
                at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
                month = at.astimezone(dt.timezone.utc).year * 12 + at.astimezone(dt.timezone.utc).month
                times &= (months >= month) & (F.col("t_date") >= F.lit(at)) if later else (months <= month) & (F.col("t_date") <= F.lit(at))
        return self._side(staged).read("readings", READINGS_SCHEMA, pid_of_uid(), ("year", "month"), times)

    def deployments(self, staged: bool = False) -> DataFrame:
        rows = self._side(staged).read("deployments", DEPLOYMENTS_SCHEMA, F.col("pid"))
        if not staged and self.main_base is not None:
            rows = conform(self.main_base, DEPLOYMENTS_SCHEMA).unionByName(rows)
        return rows

    def rejects(self) -> DataFrame:
        """What staged loads refused; a path loaded again since then counts by its last load."""
        return self._side(True).read("rejects", REJECTS_SCHEMA, F.col("path"))

    def reset_staging(self) -> None:
        """Empty the staged side."""
        self._side(True).begin().publish(replace_all=True)

    def append(self, readings: DataFrame, deployments: DataFrame, staged: bool, rejects: DataFrame | None = None) -> None:
        """Add rows whose deployment key is not yet in each target table, and what was refused."""
        side = self._side(staged)
        known = side.read("uids", UIDS_SCHEMA, pid_of_uid())
        stored = self.deployments(staged).select("m_uid")
        self._publish(side, conform(readings, READINGS_SCHEMA).join(known, "t_uid", "left_anti"),
                      conform(deployments, DEPLOYMENTS_SCHEMA).join(stored, "m_uid", "left_anti"), rejects)

    def replace(self, owners: DataFrame, readings: DataFrame, deployments: DataFrame, rejects: DataFrame | None = None) -> None:
        """Put staged rows in the place of all that is staged for ``owners``.

        ``owners`` is one column of project IDs or stations, and of paths if ``rejects`` are to
        be replaced too.  An owner without new rows disappears.
        """
        self._publish(self._side(True), conform(readings, READINGS_SCHEMA), conform(deployments, DEPLOYMENTS_SCHEMA), rejects, owners)

    def _publish(self, side: Ledger, readings: DataFrame, deployments: DataFrame, rejects: DataFrame | None,
                 owners: DataFrame | None = None) -> None:
        load = side.begin()
        written = load.write("readings", readings.withColumns({"year": F.year("t_date"), "month": F.month("t_date")}), ("year", "month"))
        load.write("uids", self.spark.read.schema(UIDS_SCHEMA).parquet(written).distinct())
        load.write("deployments", deployments.select(*DEPLOYMENTS_COLUMNS))
        if rejects is not None:
            load.write("rejects", conform(rejects, REJECTS_SCHEMA))
        load.publish(owners=owners)

    def write_rejects(self, rejects: DataFrame) -> None:
        """Add what a load refused that staged nothing."""
        load = self._side(True).begin()
        load.write("rejects", conform(rejects, REJECTS_SCHEMA))
        load.publish()

    def promote(self) -> None:
        """Copy staged rows into main once; a staged uid already in main is skipped."""
        self.append(self.readings(staged=True), self.deployments(staged=True), staged=False)


def loaded_keys(deployments: DataFrame) -> DataFrame:
    """Distinct file paths, project IDs and deployment UIDs already stored."""
    def kind(col: str, label: str) -> DataFrame:
        return deployments.where(F.col(col).isNotNull()).select(
            F.lit(label).alias("key_kind"), F.col(col).alias("key_value")).distinct()
    return kind("file_s", "file").unionByName(kind("pid", "pid")).unionByName(kind("m_uid", "uid"))


def skip_loaded_uids(new: DataFrame, stored: DataFrame, new_key: str, stored_key: str) -> DataFrame:
    """Rows of ``new`` whose key is not among ``stored``'s keys (exact match)."""
    keys = stored.select(F.col(stored_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    return new.join(keys, F.col(new_key) == F.col("__k"), "left_anti")
