"""Session settings and the shared storage root of written tables.

Jobs that write tables (the bar store, merged signals, reports, stream
checkpoints) write under one shared folder. It comes from the session: the
``quantloom.storage.dir`` setting if given, else a ``quantloom`` folder inside
the cluster's ``spark.checkpoint.dir``. Only a local session without either
gets a fresh private folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "quantloom.storage.dir"


def build_session(app: str = "quantloom", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time and splits skewed join partitions.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.sql.execution.arrow.pyspark.enabled", "true")
          .config("spark.ui.enabled", "false")
          .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (the configured base, which outlives
    one application), set to a private one only when unset on a local
    session."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-application folder; tables live beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="quantloom-ckpt-")
    sc.setCheckpointDir(path)
    return path


def storage_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORAGE_CONF, None)
    if root:
        root = root.rstrip("/")
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
        return root
    return checkpoint_dir(spark).rstrip("/") + "/quantloom"


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder of a written table. Tables derived from different input folders
    live apart, keyed by a short hash of the input folder."""
    path = f"{storage_root(spark)}/{name}"
    if source is not None:
        tag = hashlib.sha1((source if "://" in source else os.path.abspath(source)).encode()).hexdigest()[:12]
        path = f"{path}/src={tag}"
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint, below the storage folder unless the session has
    a place for checkpoints of its own."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_path(spark: SparkSession, name: str) -> str:
    """A new, never reused folder for one run's intermediate output."""
    return f"{storage_root(spark)}/runs/{name}/{uuid.uuid4().hex}"
