"""Session helpers.

Every job works in UTC: the raw tables carry wall-clock microseconds with no
zone, and all zone arithmetic is explicit.  ``ensure_utc`` pins the session
time zone; ``shared_dir`` returns the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tidewater", driver_memory: str = "8g") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI).

    Python workers must import this package (the spline fit runs in
    ``applyInPandas``); its parent folder is added to ``PYTHONPATH`` before
    the JVM starts.  On a cluster, ship the package with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root] + paths)
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.executorEnv.PYTHONPATH", root)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so timestamps read as the instants they are."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Run what is executed inside with generated methods small enough for the JVM to compile.

    The JVM never compiles a method of more than 8000 bytes of code.  A stage whose generated
    method is longer runs faster with its expressions generated one by one.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one.  Only a local session with nothing set, as in tests,
    gets a fresh folder of its own; a cluster session must name a shared one.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    base = conf_dir or ctx_dir
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="tidewater-ckpt-")
        spark.sparkContext.setCheckpointDir(base)
    elif not ctx_dir:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def materialize(spark: SparkSession, df: DataFrame, label: str = "stage", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where a frame feeds several later steps: it is computed once, its
    lineage is cut (so plans stay small), later steps read only the columns
    they need, and a lost executor costs a re-read of the written files
    rather than a recomputation.  Steps that filter by a column of ``partition_by``
    open only the files they need.
    """
    path = run_dir(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, label: str) -> str:
    """The path of a new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
