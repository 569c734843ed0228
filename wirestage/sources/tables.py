"""Table scans: Parquet folders and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a whole file table in parallel.

    Spark splits the scan into tasks by file and row group (bounded by
    ``spark.sql.files.maxPartitionBytes``), so the read grows across executors
    with the table.  Rows come back unchanged, repeats and NULLs included.
    """
    return spark.read.format(fmt).load(path)


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a whole database table, split over ``num_partitions`` tasks.

    Without a partition column JDBC reads in one task.  With one, the bounds
    are taken from the database (one small aggregate query) and Spark issues
    one range query per partition; rows outside the bounds still go to the
    first and last partitions, so no row is lost.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = spark.read.jdbc(
        url,
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def scan_query(spark: SparkSession, sql: str, views: dict[str, DataFrame]) -> DataFrame:
    """Run a caller's SELECT over named tables and return its rows.

    The tables are registered as temporary views under their names, so the
    statement is planned by Catalyst with filters and projections pushed to
    the scans.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def scan_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Run a caller's SELECT inside the database and return its rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
