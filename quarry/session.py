"""Session-level helpers: where jobs may write, and how tables are found."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from types import ModuleType

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without either (a test
    or a laptop) gets a private folder, registered as the checkpoint
    directory so that ``DataFrame.checkpoint()`` works too; on a cluster the
    setting is required, since every executor must reach the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, one per call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def ship_by_value(module: ModuleType) -> None:
    """Serialise functions of ``module`` by value when Spark sends them to tasks.

    Python workers then need no installed copy of this package: a task-side
    kernel travels with the task like a lambda would.
    """
    cloudpickle.register_pickle_by_value(module)


@contextmanager
def scoped_conf(spark: SparkSession, key: str, value: str | None):
    """Set a session setting for the duration of a block, then restore it.

    Streaming queries copy the session's settings when they start, so a
    setting applied around ``start()`` holds for that query only.
    """
    if value is None:
        yield
        return
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def listing_parallelism(spark: SparkSession) -> str:
    """Tasks for listing many input files: one per core of the cluster.

    Spark's own default (10,000 tasks) is meant for millions of files; for a
    folder of small log files it costs more than it saves.
    """
    return str(spark.sparkContext.defaultParallelism)
