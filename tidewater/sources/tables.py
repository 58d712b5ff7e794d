"""Readers for the raw input tables, each stored as ``<folder>/<name>.parquet``.

Timestamps in the raw tables carry no zone; they are read as UTC instants.
Column pruning and filters reach the Parquet scan because every job selects
only what it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidewater.session import ensure_utc

TABLES = ("rx_export", "logger_files", "deploy_sheet", "wx_stations",
          "wx_hourly", "review_windows", "store_meta")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, turning zone-less timestamps into UTC instants."""
    ensure_utc(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    casts = [
        F.col(f.name).cast("timestamp").alias(f.name)
        if isinstance(f.dataType, TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*casts)
