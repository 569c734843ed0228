"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  UTC makes dates of timestamps and the
# parsing of zone-less times independent of the machine; adaptive execution
# turns small join sides into broadcasts at run time (after measuring them),
# coalesces tiny shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(app_name: str = "wirestage", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job tables.

    Taken from ``spark.checkpoint.dir``.  Only when the session names none
    (a local run or a test) is a fresh folder made and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wirestage-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class _Open(threading.local):
    """Folders made since each open ``temporary_tables`` block of a thread began."""

    def __init__(self):
        self.blocks: list[list[str]] = []


_open = _Open()


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the tables one job run writes."""
    path = f"{shared_root(spark)}/wirestage/{name}-{uuid.uuid4().hex[:12]}"
    for made in _open.blocks:
        made.append(path)
    return path


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that the caller made itself."""
    for path in paths:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete every ``workspace`` made inside the block when it ends.

    For steps that repeat, like micro-batches, whose results lie elsewhere.
    """
    made: list[str] = []
    _open.blocks.append(made)
    try:
        yield
    finally:
        _open.blocks.pop()
        delete_folders(spark, made)
