"""Writers for warehouse and staging tables.

Tables are catalog tables stored as Parquet at a given location, so the
same code serves a local folder or a shared cluster file system.  Columns
are always matched by name.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T


# Database holding the tables the jobs create.  It is located in the
# session's shared folder, so its (managed) tables live on shared storage and
# support TRUNCATE.
DATABASE = "wirestage"


def ensure_database(spark: SparkSession) -> str:
    """Create the jobs' database under the shared folder if it is missing."""
    from wirestage.session import shared_root

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{shared_root(spark)}/wirestage/catalog'")
    return DATABASE


def table_name(purpose: str) -> str:
    """A fresh, valid, database-qualified name for a table of one job run."""
    return f"{DATABASE}.{purpose}_{uuid.uuid4().hex[:12]}"


def create_table(df: DataFrame, name: str, path: str | None = None, partition_by=None) -> str:
    """Create a Parquet catalog table holding the rows of ``df``.

    Without ``path`` the table is managed (stored in the database's shared
    location); with one it is an external table at that path.
    """
    ensure_database(df.sparkSession)
    writer = df.write.format("parquet")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def create_empty_table(spark: SparkSession, schema: T.StructType, name: str, path: str | None = None, partition_by=None) -> str:
    """Create an empty Parquet catalog table with ``schema``."""
    return create_table(spark.createDataFrame([], schema), name, path, partition_by)


def lasting_table(spark: SparkSession, purpose: str, root: str, schema: T.StructType, partition_by=()) -> str:
    """The table of this purpose under ``root``: the same for every call.

    A later run, also in a new session whose catalog doesn't know the table
    yet, finds the rows that earlier runs wrote there.
    """
    ensure_database(spark)
    name = f"{DATABASE}.{purpose}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(name):
        # Appending nothing creates the folder and leaves existing files alone.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(f"{root}/{purpose}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {partitions} LOCATION '{root}/{purpose}'")
        if partition_by:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def aligned(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the target's columns, by name, in the target's order and
    types (``insertInto`` itself matches by position)."""
    target = df.sparkSession.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def append_table(df: DataFrame, table: str) -> None:
    """Add rows to an existing table; existing rows stay and no key is checked."""
    aligned(df, table).write.insertInto(table, overwrite=False)


def _overwrite(df: DataFrame, table: str, mode: str) -> None:
    """``INSERT OVERWRITE`` with its own partition mode.

    The mode belongs to this one statement, not to the session, so writers
    that share a session can't change each other's.
    """
    df.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} WITH ('partitionOverwriteMode' = '{mode}') SELECT * FROM {{rows}}",
        rows=aligned(df, table),
    )


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table, keeping its definition.

    The table's files are truncated and rewritten in place (``INSERT
    OVERWRITE``); the table is never dropped and recreated.
    """
    _overwrite(df, table, "static")


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions that ``df`` has rows for (dynamic overwrite)."""
    _overwrite(df, table, "dynamic")


def swap_table(spark: SparkSession, table: str, successor: str) -> str:
    """Give ``successor`` the name of ``table``; return the old table's new name."""
    before = table_name("before")
    spark.sql(f"ALTER TABLE {table} RENAME TO {before}")
    spark.sql(f"ALTER TABLE {successor} RENAME TO {table}")
    return before


def clear_table(spark: SparkSession, table: str) -> None:
    """Delete every row and keep the table and its columns (``TRUNCATE``)."""
    spark.sql(f"TRUNCATE TABLE {table}")


def refresh_table(df: DataFrame, table: str) -> int:
    """Clear a table and load ``df`` in one overwrite; return the row count.

    The count is observed while writing, so the new rows are computed once.
    """
    seen = Observation("refresh")
    overwrite_table(df.observe(seen, F.count(F.lit(1)).alias("n_rows")), table)
    return int(seen.get["n_rows"])


def _column_ddl(field: T.StructField, widths: dict[str, int]) -> str:
    if field.name in widths and isinstance(field.dataType, T.StringType):
        return f"`{field.name}` VARCHAR({widths[field.name]})"
    return f"`{field.name}` {field.dataType.simpleString().upper()}"


def create_typed_table(spark: SparkSession, schema: T.StructType, name: str, widths: dict[str, int]) -> str:
    """Create an empty table whose text columns carry declared widths.

    Only columns that exist are declared; a width for a missing column is
    ignored instead of failing the statement.  Writing a longer value later
    fails, so callers check widths first.
    """
    ensure_database(spark)
    cols = ", ".join(_column_ddl(f, widths) for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet")
    return name


def write_clustered(
    df: DataFrame,
    name: str,
    dist_key: str = "source_name",
    sort_key: str = "publishedat",
    buckets: int = 16,
    rows_per_file: int = 2_000_000,
) -> str:
    """Write a table bucketed by ``dist_key`` and sorted by ``sort_key``.

    Every row of one ``dist_key`` value lands in the same bucket, and every
    file is ascending by ``sort_key``.  Each bucket is counted first and then
    written as one file per ``rows_per_file`` rows, so tasks and files follow
    the data: a source with a large share of the rows gets many of them.
    """
    ensure_database(df.sparkSession)
    # The writer's own bucket of a row.
    bucket = F.pmod(F.hash(dist_key), F.lit(buckets))
    counted = df.groupBy(bucket.alias("_bucket")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    files = {r["_bucket"]: r["_files"] for r in counted.collect()}  # one row per bucket
    spread = F.element_at(F.create_map(*[F.lit(x) for pair in files.items() for x in pair]), bucket) if files else F.lit(1)
    spread_rows = df.repartition(max(1, sum(files.values())), bucket, F.pmod(F.xxhash64(*df.columns), spread))
    (
        spread_rows.write.format("parquet")
        .bucketBy(buckets, dist_key)
        .sortBy(sort_key)
        .saveAsTable(name)
    )
    return name


def jdbc_column_types(df: DataFrame, widths: dict[str, int]) -> str:
    """``createTableColumnTypes`` for a JDBC write, built from the columns
    present only (naming a dropped column would fail the write)."""
    parts = [f"{c} VARCHAR({widths[c]})" for c in df.columns if c in widths]
    return ", ".join(parts)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None, widths=None) -> None:
    """Write rows to a database table; overwrite truncates instead of dropping."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    if widths:
        writer = writer.option("createTableColumnTypes", jdbc_column_types(df, widths))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
