"""Tables that grow load by load, each load becoming visible as a whole.

The tables of one folder share a log.  A load writes its rows to folders of its own, then
adds itself to the log; readers open the loads in the log and nothing else.  A load that
stops halfway therefore leaves nothing visible, and all its tables appear at once.  A load
may replace what earlier loads hold of some owners (stations, project IDs, paths), or of all
of them.  Nothing is rewritten or deleted.  One writer at a time may publish to a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidewater.operators.joins import join_null_safe

LOG = "load string, tag string, tables array<string>, replaces string, owner string"


def read_or_empty(spark: SparkSession, path: str | list[str], schema, **options: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if there is none yet."""
    try:
        return spark.read.schema(schema).options(**options).parquet(*[path] if isinstance(path, str) else path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class Load:
    """Rows being written, invisible until ``publish``."""

    def __init__(self, ledger: Ledger, name: str):
        self.ledger, self.name, self.tables = ledger, name, []

    def write(self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write this load's rows of a table, once; returns their folder."""
        path = f"{self.ledger.root}/{table}/load={self.name}"
        rows.write.partitionBy(*partition_by).parquet(path)
        self.tables.append(table)
        return path

    def publish(self, tag: str | None = None, owners: DataFrame | None = None, replace_all: bool = False) -> None:
        """Make the rows visible and hide all earlier ones, or those of ``owners`` (one column)."""
        spark = self.ledger.spark
        log = spark.createDataFrame([(self.name, tag, self.tables, "all" if replace_all else None, None)], LOG)
        if owners is not None:
            log = log.union(owners.distinct().select(
                F.lit(self.name), F.lit(tag), F.lit(None), F.lit("owner"), owners.columns[0]))
        log.coalesce(1).write.mode("append").parquet(f"{self.ledger.root}/log")  # one file, so it appears whole


@dataclass
class Ledger:
    spark: SparkSession
    root: str

    def log(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/log", LOG)

    def published(self) -> list[Row]:
        """One row per visible load, oldest first; those before a full replacement are left out."""
        rows = sorted(self.log().where("tables IS NOT NULL").collect(), key=lambda r: r["load"])
        start = max((i for i, r in enumerate(rows) if r["replaces"] == "all"), default=0)
        return rows[start:]

    def begin(self) -> Load:
        """A new load that sorts after all published ones."""
        last = self.log().agg(F.max("load")).first()[0]
        return Load(self, f"{int(last.split('-')[0]) + 1 if last else 0:09d}-{uuid.uuid4().hex[:12]}")

    def read(self, table: str, schema: StructType, owner: Column | None = None, partitions: Sequence[str] = (),
             where: Column | None = None) -> DataFrame:
        """All visible rows of a table.

        ``owner`` tells whose a row is, for tables in which owners are replaced.
        ``where`` may use the integer columns ``partitions`` that the table is partitioned by.
        """
        paths = [f"{self.root}/{table}/load={r['load']}" for r in self.published() if table in r["tables"]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, *[StructField(p, IntegerType()) for p in partitions], StructField("load", StringType())])
        rows = self.spark.read.schema(stored).option("basePath", f"{self.root}/{table}").parquet(*paths)
        rows = rows if where is None else rows.where(where)
        if owner is not None:
            newest = self.log().where("replaces = 'owner'").groupBy("owner").agg(F.max("load").alias("newest"))
            rows = join_null_safe(rows.withColumn("owner", owner), newest, ["owner"], "left").where("newest IS NULL OR load >= newest")
        return rows.select(*schema.names)
