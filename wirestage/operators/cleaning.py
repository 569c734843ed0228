"""Row-level cleaning steps of the staging-to-warehouse load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from wirestage.functions.text import word_count
from wirestage.functions.time import as_timestamp


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; NULLs are equal.

    Planned as a partial and a final hash aggregate: repeats collapse inside
    each task before the shuffle, so a heavily repeated row costs one shuffled
    row per task.  Idempotent.
    """
    return df.distinct()


def drop_incomplete(df: DataFrame, required=("author", "description")) -> DataFrame:
    """Drop rows where any required column is NULL.

    Empty and blank strings stay.  Written as ``isNotNull`` predicates (not
    ``dropna``) so the filter reaches the scan and, in a plan with
    ``dedup_rows``, runs below the aggregate.
    """
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return df.where(cond)


def stamp_load_time(df: DataFrame, load_ts=None) -> DataFrame:
    """Set ``load_timestamp`` to one instant on every row.

    With no ``load_ts`` the query's current time is used; Spark evaluates it
    once per query, so all tasks agree.  Pass the run's instant to make
    separate actions of the run agree too.
    """
    return df.withColumn("load_timestamp", as_timestamp(load_ts))


def tag_topic(df: DataFrame, topic: str) -> DataFrame:
    """Label every row with the searched topic, exactly as given."""
    return df.withColumn("topic", F.lit(topic))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns whose names match any of ``names``, ignoring case.

    Names matching no column are ignored; the remaining columns keep their
    order.
    """
    wanted = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in wanted])


def union_pages(frames) -> DataFrame:
    """Bag union of per-page row sets, columns matched by name."""
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b), frames)


def add_word_count(df: DataFrame, column: str = "content", null_value: int | None = -1) -> DataFrame:
    """Append ``n_words``, the ASCII-whitespace piece count of ``column``."""
    return df.withColumn("n_words", word_count(column, null_value))


def preview(df: DataFrame, n: int = 20, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order.

    Planned as a top-n per task followed by one merge of ``n`` rows per task,
    so no sort of the whole table happens.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
