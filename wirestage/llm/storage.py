"""Tables that one run of an operator writes and reads again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestage.session import temporary_tables, workspace

# Rows of at most a few dozen bytes: a hash table of about 50 MB.
MAX_BROADCAST_ROWS = 500_000


def written(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` into the cluster's shared folder and read it back.

    This cuts the lineage: later steps read files that every executor sees,
    so a lost executor never makes an earlier step run again.  Writers and
    readers hold a row group in memory; ``rows_at_once`` limits its rows, for
    tables whose rows have megabytes each.
    """
    path = workspace(df.sparkSession, name)
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_alone(spark: SparkSession, name: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Write what ``make`` returns and delete all tables that it wrote on the way."""
    path = workspace(spark, name)
    with temporary_tables(spark):
        df = make()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a written table for broadcast when its counted rows are few.

    A larger one is joined by a shuffle, where adaptive execution splits
    hot keys.
    """
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
