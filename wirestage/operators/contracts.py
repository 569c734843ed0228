"""Warehouse table contracts enforced as Spark jobs: surrogate ids, value
widths and primary keys."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

from wirestage.session import shared_root

# Bits of monotonically_increasing_id() that hold the row's position within
# its partition; the partition index sits above them.
_ROW_BITS = 33

# Copies of one repeated row that a single task writes out.
_COPIES_PER_TASK = 100_000


def _order(c) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_record_ids(df: DataFrame, order_by, start=1, id_col: str = "idrecord") -> DataFrame:
    """Gap-free surrogate ids ``start, start+1, ...`` in a fixed total order.

    Equal rows are interchangeable, so they are first counted (a partial
    aggregate, skew-safe) and expanded again with a copy index, very many
    copies by several tasks.  Sorting on
    ``order_by``, then every other column, then the copy index is a total
    order with no ties: the result does not depend on task order, so a
    recomputed task (a lost executor) reproduces it exactly, and the range
    partitioner can split a heavily repeated row across tasks by its copy
    index.  After the global range sort each row's partition index and
    position are fixed by a reliable checkpoint in the shared folder;
    per-partition counts are summed into offsets (one row per partition: a
    bounded broadcast) and each id is ``start + offset + position``.  No
    single-partition window is used.

    Looking for very many copies, sampling the ranges and sorting each read the
    counted rows, so these lie on the executors' disks until the sort is done.

    ``start`` may be an int or a Column expression.
    """
    spark = df.sparkSession
    shared_root(spark)
    cols = list(df.columns)
    named = [c for c in order_by if isinstance(c, str)]
    keys = [_order(c) for c in order_by] + [F.col(c).asc_nulls_first() for c in cols if c not in named]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.DISK_ONLY)
    try:
        ordered = (
            _expand(counted, cols)
            .orderBy(*keys, F.col("_copy").asc())
            .withColumn("_pos", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        counted.unpersist()
    part = F.shiftright(F.col("_pos"), _ROW_BITS)
    offsets = (
        ordered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = ordered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (start_col.cast("long") + F.col("_offset") + local).alias(id_col),
        *cols,
    )


def _expand(counted: DataFrame, cols: list[str]) -> DataFrame:
    """``_n`` copies of every row, numbered by ``_copy`` from 1."""
    size = F.lit(_COPIES_PER_TASK).cast("long")
    few = counted.where(F.col("_n") <= size).select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy"))
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = counted.where(F.col("_n") > size).select(
        *cols, "_n", F.explode(F.sequence(F.lit(1).cast("long"), "_n", size)).alias("_first")
    )
    last = F.least(F.col("_n"), F.col("_first") + size - 1)
    many = parts.repartition(tasks, "_first").select(*cols, F.explode(F.sequence("_first", last)).alias("_copy"))
    return few.union(many)


def check_widths(df: DataFrame, widths: dict[str, int], unit: str = "chars", id_col: str = "idrecord") -> DataFrame:
    """Values longer than their declared ``VARCHAR(n)`` width.

    One row per row and violating column: ``id_col``, ``column_name``,
    ``width`` and ``value_length`` in characters (``unit='chars'``) or UTF-8
    bytes (``unit='bytes'``).  NULL never violates and a value of exactly the
    width fits.  A narrow projection and explode: no shuffle.
    """
    if unit not in ("chars", "bytes"):
        raise ValueError("unit must be 'chars' or 'bytes'")
    measure = F.length if unit == "chars" else F.octet_length
    present = [c for c in widths if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame(
            [], f"{id_col} bigint, column_name string, width int, value_length int"
        )
    checks = [
        F.when(
            measure(F.col(c)) > F.lit(widths[c]),
            F.struct(
                F.lit(c.lower()).alias("column_name"),
                F.lit(widths[c]).cast("int").alias("width"),
                measure(F.col(c)).cast("int").alias("value_length"),
            ),
        )
        for c in present
    ]
    violations = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (
        df.select(F.col(id_col), F.explode(violations).alias("_v"))
        .select(id_col, "_v.column_name", "_v.width", "_v.value_length")
    )


def fits_widths(widths: dict[str, int], columns, unit: str = "chars") -> Column:
    """True when every present column's value fits its width (NULL fits)."""
    measure = F.length if unit == "chars" else F.octet_length
    cond = F.lit(True)
    for c, w in widths.items():
        if c in columns:
            cond = cond & F.coalesce(measure(F.col(c)) <= F.lit(w), F.lit(True))
    return cond


def check_primary_key(df: DataFrame, keys) -> DataFrame:
    """Key values that contain a NULL or occur in more than one row.

    One row per offending key value with ``n_rows``; NULLs group together.
    A partial aggregate first, so a hot key costs one row per task in the
    shuffle.
    """
    keys = list(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(has_null | (F.col("n_rows") > 1))
