"""Streams: any arrival order and batch size, and restarts from the checkpoint,
give the batch result with nothing lost or repeated."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidewater.operators.ledger import Ledger
from tidewater.operators.store import Store
from tidewater.plans import loggers, pipelines, receivers, streams
from tidewater.sources.tables import TABLES, read_table
from tidewater.streaming import ingest
from tidewater.streaming.receivers import run_receiver_stream, stage_batch

from table_checks import tables_dir

SCALE = "sf0.001"


def _split_into_files(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files, in a shuffled row order."""
    df.withColumn("__part", (F.rand(seed) * parts).cast("int")).repartition(parts, "__part") \
        .drop("__part").write.mode("overwrite").parquet(folder)


def _stream(spark, folder, schema, per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch).parquet(folder)


def test_file_arrivals_restart_emits_each_path_once(spark):
    src = tables_dir(SCALE)
    files = read_table(spark, src, "logger_files")
    stored = read_table(spark, src, "store_meta")
    work = tempfile.mkdtemp(prefix="arrivals-test-")
    early = files.where(F.col("received_at") < "2024-06-01")
    late = files.where(F.col("received_at") >= "2024-06-01")
    # Dropped files arrive in received_at order: each group lands as one file.
    early.coalesce(1).write.parquet(f"{work}/drop/a")
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    ingest.run_file_arrivals(spark, _stream(spark, f"{work}/drop/*", files.schema), stored, out, ckpt)
    first_run = spark.read.parquet(out).count()
    # More files land; the stream restarts from its checkpoint.
    late.coalesce(1).write.parquet(f"{work}/drop/b")
    ingest.run_file_arrivals(spark, _stream(spark, f"{work}/drop/*", files.schema), stored, out, ckpt)
    got = spark.read.parquet(out)
    assert got.count() == got.select("path").distinct().count()
    want = loggers.first_arrivals(spark, src)
    assert sorted(got.collect()) == sorted(want.select("path", "file_id", "received_at").collect())
    assert first_run <= got.count()


def test_receiver_stream_any_order_and_restart(spark):
    src = tables_dir(SCALE)
    rx = read_table(spark, src, "rx_export")
    work = tempfile.mkdtemp(prefix="rx-stream-test-")
    for name in TABLES:
        if name != "store_meta":
            os.symlink(f"{src}/{name}.parquet", f"{work}/{name}.parquet")
    # stored numbers with a gap: the next deployment gets a number that is stored already
    station = rx.where("station_name IS NOT NULL").groupBy("station_name").count().orderBy(F.desc("count")).first()[0]
    stored = read_table(spark, src, "store_meta")
    gap = stored.limit(1).withColumns({"m_uid": F.lit(f"{station}-2"), "pid": F.lit(station)})
    stored.union(gap).write.parquet(f"{work}/store_meta.parquet")

    _split_into_files(rx.where(F.xxhash64("line_no") % 2 == 0), f"{work}/drop/a", 2, 1)
    run_receiver_stream(spark, work, _stream(spark, f"{work}/drop/*", rx.schema), work)
    # The other rows of the same files arrive later, in another order; the stream restarts.
    _split_into_files(rx.where(F.xxhash64("line_no") % 2 != 0), f"{work}/drop/b", 1, 2)
    store = run_receiver_stream(spark, work, _stream(spark, f"{work}/drop/*", rx.schema), work)
    got = sorted(map(str, store.readings(staged=True).collect()))
    assert got == sorted(map(str, receivers.receiver_readings(spark, work).collect()))
    assert len({r.m_uid for r in store.deployments(staged=True).collect()}) == store.deployments(staged=True).count()


def test_a_batch_stages_its_own_stations_only(spark, tmp_path):
    src = tables_dir(SCALE)
    rx = read_table(spark, src, "rx_export")
    stations = [r[0] for r in rx.where("description = 'Temperature'").select("station_name").distinct().orderBy("station_name").take(3)]
    store = Store(spark, f"{tmp_path}/store")

    def stage(batch, batch_id):
        stage_batch(spark, src, str(tmp_path), store, batch, batch_id)
    stage(rx.where(F.col("station_name").isin(stations[:2])), 0)
    first = store.readings(staged=True).count()
    stage(rx.where(F.col("station_name") == stations[2]), 1)
    log = [(r.load, r.owner) for r in Ledger(spark, f"{tmp_path}/store/staged").log().where("replaces = 'owner'").collect()]
    assert {owner for load, owner in log if load == max(log)[0]} == {stations[2]}
    assert store.readings(staged=True).count() >= first
    stage(rx.where(F.col("station_name") == stations[2]), 1)  # repeated after a failure
    want = [tuple(r) for r in receivers.receiver_readings(spark, src).collect() if r.t_uid.rsplit("-", 1)[0] in stations]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in store.readings(staged=True).collect())


def test_files_dropped_into_a_folder_load_once(spark, tmp_path):
    src = tables_dir(SCALE)
    files = read_table(spark, src, "logger_files").where("path NOT LIKE '%Thumbs%'")
    headed = F.contains(F.col("content").cast("string"), F.lit("<SCHEADER>"))
    files = [r for some in (files.where(headed), files.where(~headed)) for r in some.orderBy("path").limit(12).collect()][::-1]

    def drop(rows):
        for r in rows:
            os.makedirs(os.path.dirname(f"{tmp_path}/drop/{r.path}"), exist_ok=True)
            with open(f"{tmp_path}/drop/{r.path}", "wb") as f:
                f.write(r.content)
    drop(files[::2])
    first = streams.ingest_drop_folder(spark, src, f"{tmp_path}/drop", f"{tmp_path}/load").count()
    drop(files[1::2])
    for _ in range(2):
        got = streams.ingest_drop_folder(spark, src, f"{tmp_path}/drop", f"{tmp_path}/load").collect()
    assert 0 < first < len(got) == len({r.m_uid for r in got})
    assert {r.file_s for r in got} <= {r.path for r in files}
    refused = Store(spark, f"{tmp_path}/load/store").rejects().collect()
    assert {r.path for r in refused if r.m_uid is None} | {r.file_s for r in got} <= {r.path for r in files}
    assert len(refused) == len(set(refused)) > 0


def test_incremental_load_continues_in_its_folder(spark):
    src = tables_dir(SCALE)
    work = tempfile.mkdtemp(prefix="incremental-test-")
    for name in TABLES:
        if name != "logger_files":
            os.symlink(f"{src}/{name}.parquet", f"{work}/{name}.parquet")
    files = read_table(spark, src, "logger_files")
    early = F.col("received_at") < "2024-06-01"
    files.where(early).coalesce(1).write.parquet(f"{work}/logger_files.parquet")
    first = streams.incremental_ingest(spark, work, f"{work}/load").count()
    files.where(~early).coalesce(1).write.mode("append").parquet(f"{work}/logger_files.parquet")
    got = streams.incremental_ingest(spark, work, f"{work}/load").select("m_uid", "file_s", "haul_date_start").collect()
    assert 0 < first < len(got) == len({r["m_uid"] for r in got})
    want = pipelines.ingest_directory(spark, src).select("file_s", "haul_date_start").collect()
    assert sorted(map(tuple, want)) == sorted(tuple(r)[1:] for r in got)
