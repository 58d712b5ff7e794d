"""Incremental loads driven by Structured Streaming.

A drop folder (or an export table) is read as a file stream.  Each
micro-batch is handled in ``foreachBatch`` with writes that are safe to
repeat: a batch replayed after a failure finds its rows already written and
adds nothing, so a restart from the checkpoint neither loses nor repeats
rows.  No watermark is set: a file or row arriving long after its readings
were taken must still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import manifest as mf
from tidewater.operators.ledger import read_or_empty
from tidewater.sources import files as fl


#: Columns of Spark's ``binaryFile`` source.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
ARRIVAL_SCHEMA = "path string, file_id bigint, received_at timestamp"


def file_arrivals_batch(batch: DataFrame, stored: DataFrame, emitted: DataFrame) -> DataFrame:
    """New first arrivals in one batch: paths neither stored nor emitted before."""
    scanned = fl.scan_logger_files(batch.select(
        "file_id", "path", "received_at", F.lit(b"").cast("binary").alias("content")))
    first = mf.first_arrivals(scanned.select("file_id", "path", "received_at"), stored)
    return first.join(emitted.select("path"), "path", "left_anti")


def run_file_arrivals(spark: SparkSession, stream: DataFrame, stored: DataFrame, out_dir: str,
                      checkpoint_dir: str) -> None:
    """Pass on each dropped path once, at its first arrival, until the stream is drained.

    ``stream`` is a streaming frame of dropped files (``file_id, path,
    received_at``) arriving in ``received_at`` order; the emitted arrivals
    are appended to the Parquet table ``out_dir``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        emitted = read_or_empty(spark, out_dir, ARRIVAL_SCHEMA)
        new = file_arrivals_batch(batch, stored, emitted)
        new.write.mode("append").parquet(out_dir)

    query = (stream.select("file_id", "path", "received_at").writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def dropped_files(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Files written into ``folder`` or below it, as a stream with the columns of ``logger_files``.

    Paths are relative to ``folder``; a file arrives when it was last changed.
    """
    root = folder.rstrip("/") + "/"
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", files_per_batch).load(root))
    return files.select(
        F.xxhash64("path", "modificationTime").alias("file_id"), F.substring_index("path", root, -1).alias("path"),
        F.col("modificationTime").alias("received_at"), F.col("length").alias("size_bytes"), "content")
