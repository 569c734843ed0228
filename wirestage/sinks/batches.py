"""Tables whose batches are replaced as a whole.

Rows lie in one folder per write.  A manifest, one row per batch, tells which
folder holds a batch's current rows.  A write adds its folder first and then a
new version of the manifest, by renaming one folder.  Readers use the latest
version: a write that stops at any point leaves the table as it was.  Batch
ids are data, never folder names, so ``''``, null and ``007`` stay apart.
"""

from __future__ import annotations

import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirestage.session import delete_folders
from wirestage.sinks.tables import DATABASE, aligned, ensure_database

MANIFEST = "batch string, written string"
# Tables that loads are appended to have the load's token as their batch.
LOAD = "_load"
# Folders that this process wrote, by table.
_written: dict[str, set[str]] = {}


class Conflict(RuntimeError):
    """Other writers kept changing the table."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    where = jvm.Path(path)
    system = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, system, system.makeQualified(where)


def latest_version(spark: SparkSession, folder: str) -> int:
    """Number of the newest manifest; 0 if the table doesn't exist yet."""
    _, system, path = _hadoop(spark, f"{folder}/manifest")
    names = [s.getPath().getName() for s in system.listStatus(path)] if system.exists(path) else []
    return max((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), default=0)


def _publish(spark: SparkSession, draft: str, folder: str, version: int) -> bool:
    """Rename a written manifest to its version; False if another writer took that number."""
    jvm, system, source = _hadoop(spark, draft)
    context = jvm.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = spark.sparkContext._gateway.new_array(jvm.Options.Rename, 0)
    try:
        context.rename(source, system.makeQualified(jvm.Path(f"{folder}/manifest/version={version}")), no_overwrite)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error.java_exception):
            raise
        return False
    return True


def read_manifest(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest/version={version}")


def _commit(spark: SparkSession, folder: str, entries: DataFrame, tries: int = 20) -> None:
    """Add ``entries`` to the latest manifest; they take the place of those of the same batches."""
    named = entries.where("batch IS NOT NULL").select("batch")
    for _ in range(tries):
        version = latest_version(spark, folder)
        kept = read_manifest(spark, folder, version).join(named, "batch", "left_anti") if version else entries.limit(0)
        draft = f"{folder}/manifest/_draft-{uuid.uuid4().hex}"
        kept.unionByName(entries).coalesce(1).write.parquet(draft)
        if _publish(spark, draft, folder, version + 1):
            _written.setdefault(folder, set()).add(f"manifest/version={version + 1}")
            return
    raise Conflict(f"{folder} changed {tries} times while a batch was replaced")


def _write_rows(rows: DataFrame, folder: str, column: str) -> tuple[str, bool]:
    """Write rows to a folder of their own, batch by batch; tell its name and whether rows without a batch came along."""
    # A letter first, so that no name is taken for a number.
    name = f"w{uuid.uuid4().hex}"
    seen = Observation(name)
    # All rows of a load have one token, so there is nothing to group.
    grouped = rows if column == LOAD else rows.hint("rebalance", column).sortWithinPartitions(column)
    grouped.observe(seen, F.count_if(F.col(column).isNull()).alias("loose")).write.parquet(f"{folder}/rows/written={name}")
    _written.setdefault(folder, set()).add(f"rows/written={name}")
    return name, bool(seen.get["loose"])


def write_by_batch(rows: DataFrame, folder: str, batches: DataFrame, column: str = "batch_id") -> None:
    """Make the rows of every batch in ``batches`` exactly those of ``rows``.

    Batches without rows lose theirs, and rows of other batches are left out.
    Rows without a batch belong to none: they are added and stay.
    """
    spark = rows.sparkSession
    name, loose = _write_rows(rows, folder, column)
    entries = batches.select(F.col(column).cast("string").alias("batch")).where("batch IS NOT NULL").distinct()
    if loose:
        entries = entries.union(spark.createDataFrame([(None,)], "batch string"))
    _commit(spark, folder, entries.withColumn("written", F.lit(name)))


def _current_rows(folder: str, columns: list[str], column: str) -> str:
    """SQL of the table's current rows.

    The batch comes from the manifest, so a condition on it picks manifest
    rows first, and then only the folders that these name are read.
    """
    path = folder.replace("`", "``")
    listed = ", ".join(f"m.batch AS `{c}`" if c == column else f"r.`{c}`" for c in columns if c != LOAD)
    return f"""SELECT {listed} FROM parquet.`{path}/rows` r
        JOIN (SELECT batch, written FROM parquet.`{path}/manifest`
              WHERE version = (SELECT max(version) FROM parquet.`{path}/manifest`)) m
        ON r.written = m.written AND r.`{column}` <=> m.batch"""


def read_by_batch(spark: SparkSession, folder: str, schema: T.StructType, column: str = "batch_id") -> DataFrame:
    """The current rows of the table in ``folder``."""
    return spark.sql(_current_rows(folder, schema.names, column))


def batch_table(spark: SparkSession, purpose: str, root: str, schema: T.StructType, column: str = "batch_id") -> str:
    """The name of the table of this purpose under ``root``, made when missing.

    It is a view of the current rows; ``replace_batches`` changes them.
    """
    ensure_database(spark)
    folder = f"{root}/{purpose}"
    if not latest_version(spark, folder):
        nothing = spark.createDataFrame([], schema)
        write_by_batch(nothing, folder, nothing, column)
    view = f"{DATABASE}.{purpose}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(view):
        spark.sql(f"CREATE VIEW {view} TBLPROPERTIES ('folder' = '{folder}') AS {_current_rows(folder, schema.names, column)}")
    return view


def replace_batches(rows: DataFrame, table: str, batches: DataFrame, column: str = "batch_id") -> None:
    """``write_by_batch`` for the table that ``batch_table`` named; columns match by name."""
    write_by_batch(aligned(rows, table), _folder(rows.sparkSession, table), batches, column)


def _folder(spark: SparkSession, table: str) -> str:
    return next(r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == "folder")


def load_table(spark: SparkSession, purpose: str, root: str, schema: T.StructType) -> str:
    """The name of a table under ``root`` that ``append_load`` adds rows to, made when missing."""
    return batch_table(spark, purpose, root, T.StructType([*schema.fields, T.StructField(LOAD, T.StringType())]), LOAD)


def append_load(rows: DataFrame, table: str, token: str | None = None) -> None:
    """Add rows to a table that ``load_table`` named; existing rows stay.

    A load that is tried again with the same ``token`` counts once: its rows
    take the place of those that the first try added.
    """
    spark, token = rows.sparkSession, token or uuid.uuid4().hex
    marked = aligned(rows, table).withColumn(LOAD, F.lit(token))
    write_by_batch(marked, _folder(spark, table), spark.createDataFrame([(token,)], f"{LOAD} string"), LOAD)


def drop_replaced(spark: SparkSession, root: str) -> None:
    """Delete what this process wrote to the tables under ``root`` and neither of their last two versions uses."""
    for folder in [f for f in _written if f.startswith(f"{root}/")]:
        version = latest_version(spark, folder)
        last = range(max(1, version - 1), version + 1)
        used = {f"manifest/version={v}" for v in last}
        for v in last:
            used |= {f"rows/written={r.written}" for r in read_manifest(spark, folder, v).select("written").distinct().collect()}
        delete_folders(spark, [f"{folder}/{name}" for name in _written[folder] - used])
        _written[folder] &= used
