"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under a total order, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before
    the shuffle, so each task ships at most ``k`` rows per group and a hot
    group never gathers all of its rows in one task.  ``order_cols`` should
    make the order total so ranks are repeatable.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))
