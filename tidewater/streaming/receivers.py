"""Receiver export rows loaded as they arrive, a few stations at a time.

Later rows can change a file's date order, a deployment's span or a station's numbering, so
every station that a batch touches is staged anew from all its rows, and all other stations
are left alone.  Rows are kept by station; the votes on date orders are kept as counts, to
which a batch adds its own.  A file whose order changes touches all its stations.

A batch that is repeated after a failure finds its rows kept and stages its stations again,
which puts the same rows in the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater.functions.dates import DATE_ORDERS
from tidewater.operators import receivers as rcv
from tidewater.operators.joins import join_null_safe
from tidewater.operators.ledger import Ledger
from tidewater.operators.store import Store
from tidewater.plans.receivers import ReceiverChain
from tidewater.session import materialize

#: Folders that the kept rows are dealt to by station; a batch opens those of its stations.
STATION_PARTS = 64

STATIONS = StructType([StructField(c, StringType()) for c in ("export_path", "station_name")] + [StructField("batch", LongType())])
COUNTS = StructType([StructField(c, StringType()) for c in ("export_path", "column_name")]
                    + [StructField(c, LongType()) for c in (*DATE_ORDERS, "batch")])


def _part() -> Column:
    return F.pmod(F.xxhash64("station_name"), F.lit(STATION_PARTS)).cast("int")


def keep_rows(kept: Ledger, batch: DataFrame, batch_id: int) -> None:
    """Keep a batch's rows, stations and date-order counts, once."""
    if str(batch_id) in (r["tag"] for r in kept.published()):
        return
    load = kept.begin()
    path = load.write("rows", batch.withColumn("part", _part()), ("part",))
    rows = kept.spark.read.schema(batch.schema).parquet(path)
    load.write("stations", rows.select("export_path", "station_name").distinct().withColumn("batch", F.lit(batch_id)))
    load.write("counts", rcv.date_order_counts(rows).withColumn("batch", F.lit(batch_id)))
    load.publish(tag=str(batch_id))


def date_orders(counts: DataFrame) -> DataFrame:
    return rcv.most_read_order(counts.groupBy("export_path", "column_name").agg(*[F.sum(o).alias(o) for o in DATE_ORDERS]))


def touched_stations(kept: Ledger, batch_id: int) -> DataFrame:
    """Stations with rows in the batch, and those of files whose date order it changed."""
    counts, stations = kept.read("counts", COUNTS), kept.read("stations", STATIONS)
    before = date_orders(counts.where(F.col("batch") < batch_id)).select("export_path", "column_name", F.col("date_order").alias("old"))
    changed = date_orders(counts).join(before, ["export_path", "column_name"]).where(~F.col("old").eqNullSafe(F.col("date_order")))
    touched = stations.where(F.col("batch") == batch_id).union(stations.join(changed, "export_path", "left_semi"))
    return touched.select("station_name").distinct()


def stage_batch(spark: SparkSession, tables_dir: str, folder: str, store: Store, batch: DataFrame, batch_id: int) -> None:
    """Keep a batch of export rows under ``folder`` and stage the stations it touches anew."""
    kept = Ledger(spark, f"{folder}/kept")
    keep_rows(kept, batch, batch_id)
    touched = materialize(spark, touched_stations(kept, batch_id), "touched-stations")
    parts = [r[0] for r in touched.select(_part()).distinct().collect()]
    rows = kept.read("rows", batch.schema, partitions=("part",), where=F.col("part").isin(parts))
    rows = join_null_safe(rows, touched, ["station_name"], "left_semi")
    chain = ReceiverChain(spark, tables_dir, rx=rows, votes=date_orders(kept.read("counts", COUNTS)))
    store.replace(touched, rcv.readings_table_columns(chain.readings), chain.deployment_rows)


def run_receiver_stream(spark: SparkSession, tables_dir: str, stream: DataFrame, folder: str) -> Store:
    """Stage export rows from ``stream`` until it is drained; a later call goes on where this one ends.

    ``folder`` holds the checkpoint, the rows kept and the store that is returned.  There is no
    watermark: a row counts however late it arrives.
    """
    store = Store(spark, f"{folder}/store")
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: stage_batch(spark, tables_dir, folder, store, batch, batch_id))
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store
