"""Streaming jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, streams its input table
to the end (``availableNow``), and returns what the stream wrote.  Outputs
and checkpoints go to a new folder under the shared checkpoint folder.
``incremental_ingest`` can be given a folder of its own to continue in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.ledger import read_or_empty
from tidewater.operators.store import Store
from tidewater.plans.loggers import LoggerChain
from tidewater.plans.pipelines import stage_folder_load
from tidewater.session import ensure_utc, materialize, run_dir
from tidewater.sources.tables import read_table
from tidewater.streaming import ingest
from tidewater.streaming.receivers import run_receiver_stream


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A table's files as a stream, up to ``files_per_batch`` per micro-batch.

    The table is either a folder of Parquet files or one file; a single
    file is streamed from its parent folder, filtered by its name.
    """
    ensure_utc(spark)
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    single_file = all(f.rstrip("/").endswith(f"/{name}.parquet")
                      for f in spark.read.parquet(path).inputFiles())
    if not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def file_arrivals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each dropped path not already stored, read as a stream."""
    base = run_dir(spark, "file-arrivals")
    stored = read_table(spark, tables_dir, "store_meta")
    ingest.run_file_arrivals(spark, stream_table(spark, tables_dir, "logger_files"), stored,
                             f"{base}/arrivals", f"{base}/checkpoint")
    return read_or_empty(spark, f"{base}/arrivals", ingest.ARRIVAL_SCHEMA)


def receiver_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings after streaming every receiver export row."""
    stream = stream_table(spark, tables_dir, "rx_export")
    return run_receiver_stream(spark, tables_dir, stream, run_dir(spark, "receiver-stream")).readings(staged=True)


def load_new_files(spark: SparkSession, tables_dir: str, stream: DataFrame, folder: str) -> Store:
    """Load each file of ``stream`` once through the full folder load, until it is drained.

    ``stream`` has the columns of ``logger_files``; ``tables_dir`` holds the other tables.  Each
    micro-batch takes the first arrivals of paths not yet stored or loaded, runs the folder
    load on just those files (project IDs continue after every ID already stored or staged)
    and adds the result, with what was refused, to the staged side of the store.  A repeated
    batch finds its paths loaded and loads nothing.  ``folder`` holds the store and the
    checkpoint: a later call with the same one loads only what arrived since.
    """
    store_meta = read_table(spark, tables_dir, "store_meta")
    store = Store(spark, f"{folder}/store", main_base=store_meta)
    arrivals_dir = f"{folder}/arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = store_meta.unionByName(store.deployments(staged=True))
        emitted = read_or_empty(spark, arrivals_dir, ingest.ARRIVAL_SCHEMA)
        new = materialize(spark, ingest.file_arrivals_batch(batch, known, emitted), "arrivals-batch")
        if new.isEmpty():
            return
        files = batch.join(new.select("file_id"), "file_id", "left_semi").select(*batch.columns)
        stage_folder_load(LoggerChain(spark, tables_dir, logger_files=files, store_meta=known), store)
        new.write.mode("append").parquet(arrivals_dir)

    query = (stream.writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return store


def incremental_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load each newly dropped logger file once; returns the staged deployment rows.

    Give the same ``folder`` each time to load only what arrived since the last call.
    """
    stream = stream_table(spark, tables_dir, "logger_files")
    return load_new_files(spark, tables_dir, stream, folder or run_dir(spark, "incremental-ingest")).deployments(staged=True)


def ingest_drop_folder(spark: SparkSession, tables_dir: str, drop_folder: str, folder: str) -> DataFrame:
    """Load logger files written into ``drop_folder`` since the last call with the same ``folder``.

    Returns all deployment rows staged so far.
    """
    return load_new_files(spark, tables_dir, ingest.dropped_files(spark, drop_folder), folder).deployments(staged=True)
