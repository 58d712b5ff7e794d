"""A stored weekly table of bottom temperature by position, kept up to date by sums.

Stored are, for each owner of readings (a station or a deployment), the sum and number of
its temperatures per position and week.  New or changed readings replace the sums of their
owners; all others are left alone.  Means are formed when the table is read, so they equal those
of a full rebuild whatever the order of updates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tidewater.functions.dates import week_start
from tidewater.operators.ledger import Ledger

KINDS = ("receiver", "logger")
PLACE = ["lat_dd", "lon_dd", "week_start"]
SUMS = StructType([
    StructField("owner_id", StringType()), StructField("lat_dd", DoubleType()), StructField("lon_dd", DoubleType()),
    StructField("week_start", TimestampType()), StructField("total", DoubleType()),
    *[StructField(f"n_{kind}", LongType()) for kind in KINDS]])


@dataclass
class Atlas:
    spark: SparkSession
    folder: str

    def update(self, readings: DataFrame, kind: str, owners: DataFrame | None = None) -> None:
        """Put readings in the place of all that is stored of their owners.

        ``readings`` has ``owner_id, t_date, lat_dd, lon_dd, temp``; ``kind`` is one of ``KINDS``.
        ``owners`` names, in one column, those to replace; by default the ones with readings.
        Name those that have none left, too.
        """
        load = Ledger(self.spark, self.folder).begin()
        written = load.write("sums", readings.where("temp IS NOT NULL").groupBy(
            "owner_id", "lat_dd", "lon_dd", week_start(F.col("t_date")).alias("week_start")).agg(
            F.sum("temp").alias("total"), *[(F.count("*") if k == kind else F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS]))
        load.publish(owners=owners if owners is not None else self.spark.read.schema(SUMS).parquet(written).select("owner_id"))

    def weekly(self) -> DataFrame:
        """Mean temperature and number of readings per position and Monday-start UTC week."""
        sums = Ledger(self.spark, self.folder).read("sums", SUMS, F.col("owner_id"))
        counts = [F.sum(f"n_{kind}").alias(f"n_{kind}") for kind in KINDS]
        return sums.groupBy(*PLACE).agg(F.sum("total").alias("total"), *counts).select(
            *PLACE, (F.col("total") / (F.col("n_receiver") + F.col("n_logger"))).alias("mean_temp"), "n_receiver", "n_logger")
