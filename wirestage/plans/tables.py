"""Table maintenance jobs: append, overwrite, truncate, refresh, typed
creation, clustered rewrite and word-count backfill.

Each job works on a table it creates under the session's shared folder
(starting as a copy of a given table where the job needs existing rows) and
returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wirestage.functions.text import word_count
from wirestage.operators.cleaning import union_pages as union_by_name
from wirestage.operators.contracts import fits_widths
from wirestage.plans import DEFAULT_LOAD_TS
from wirestage.plans.loading import clean
from wirestage.plans.reference_sql import CLEANED_CTE, STAGING_COLS, WORDS
from wirestage.plans.staging import STAGE_BATCH_SQL, stage_batch_rows
from wirestage.schemas import STAGING_COLUMNS, TYPED_TARGET_WIDTHS, WAREHOUSE_COLUMNS
from wirestage.session import workspace
from wirestage.sinks import tables as sinks
from wirestage.sources.tables import read_table


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_articles").select(*STAGING_COLUMNS)


def _new_extract(spark: SparkSession, tables_dir: str, load_ts) -> DataFrame:
    return stage_batch_rows(
        read_table(spark, tables_dir, "response_pages"), read_table(spark, tables_dir, "news_requests"), load_ts
    )


def _staging_copy(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    return sinks.create_table(_staged(spark, tables_dir), sinks.table_name(purpose))


def append_table(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Append a new extract to a copy of the staging table; nothing merged."""
    target = _staging_copy(spark, tables_dir, "append_table")
    sinks.append_table(_new_extract(spark, tables_dir, load_ts), target)
    return spark.table(target).select(*STAGING_COLUMNS)


def overwrite_table(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Replace every row of a staging copy by a new extract, keeping its definition."""
    target = _staging_copy(spark, tables_dir, "overwrite_table")
    sinks.overwrite_table(_new_extract(spark, tables_dir, load_ts), target)
    return spark.table(target).select(*STAGING_COLUMNS)


def clear_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncate a staging copy; the empty table keeps its columns and types."""
    target = _staging_copy(spark, tables_dir, "clear_table")
    sinks.clear_table(spark, target)
    return spark.table(target).select(*STAGING_COLUMNS)


def refresh_staging(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Clear staging and load the newest extract in one overwrite.

    The staged row count is observed during the write and recorded next to
    the table.
    """
    target = _staging_copy(spark, tables_dir, "refresh_staging")
    n_rows = sinks.refresh_table(_new_extract(spark, tables_dir, load_ts), target)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").where(F.col("col_name") == "Location").first()
    if location is not None:
        spark.createDataFrame([(n_rows,)], "n_rows long").write.mode("overwrite").parquet(
            location["data_type"].rstrip("/") + "_row_count"
        )
    return spark.table(target).select(*STAGING_COLUMNS)


def union_pages(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Earlier staging rows plus a new extract, as one bag matched by name."""
    return union_by_name([_staged(spark, tables_dir), _new_extract(spark, tables_dir, load_ts)]).select(
        *STAGING_COLUMNS
    )


def create_typed_table(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Create the typed warehouse target and load the cleaned rows that fit.

    Widths are checked (in characters) before writing, so no value longer
    than its declared width ever reaches the table.
    """
    rows = clean(_staged(spark, tables_dir), load_ts)
    root = workspace(spark, "create_typed_table")
    name = sinks.table_name("typed")
    sinks.create_typed_table(spark, rows.schema, name, TYPED_TARGET_WIDTHS)
    fitting = rows.where(fits_widths(TYPED_TARGET_WIDTHS, rows.columns, "chars"))
    rejected = rows.where(~fits_widths(TYPED_TARGET_WIDTHS, rows.columns, "chars"))
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")
    sinks.append_table(fitting, name)
    return spark.table(name).select(*rows.columns)


def write_clustered(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """Rewrite the warehouse bucketed by source and sorted by publish time."""
    wh = read_table(spark, tables_dir, "article_warehouse").select(*WAREHOUSE_COLUMNS)
    name = sinks.write_clustered(wh, sinks.table_name("clustered"), buckets=buckets)
    return spark.table(name).select(*WAREHOUSE_COLUMNS)


def backfill_word_counts(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the warehouse with ``n_words`` on every row, old rows included.

    Given the name of a catalog table, rewrites that table instead of the
    folder's, and the result takes its place.
    """
    wh = spark.table(warehouse) if warehouse else read_table(spark, tables_dir, "article_warehouse")
    rewritten = wh.select(*WAREHOUSE_COLUMNS).withColumn("n_words", word_count("content"))
    name = sinks.create_table(rewritten, sinks.table_name("warehouse"))
    if warehouse:
        sinks.swap_table(spark, warehouse, name)
    return spark.table(warehouse or name)


# --- reference SQL (DuckDB) -------------------------------------------------

# Earlier staging rows plus the new extract.
APPEND_TABLE_SQL = f"SELECT {STAGING_COLS} FROM staged_articles UNION ALL ({STAGE_BATCH_SQL})"

UNION_PAGES_SQL = APPEND_TABLE_SQL

# Only the new extract remains.
OVERWRITE_TABLE_SQL = STAGE_BATCH_SQL

REFRESH_STAGING_SQL = STAGE_BATCH_SQL

# The cleared table keeps its columns and holds no rows.
CLEAR_TABLE_SQL = f"SELECT {STAGING_COLS} FROM staged_articles WHERE false"

# Cleaned rows whose bounded text values fit their widths (in characters).
CREATE_TYPED_TABLE_SQL = f"""WITH to_clean AS (SELECT * FROM staged_articles), {CLEANED_CTE}
SELECT * FROM cleaned
WHERE {" AND ".join(f"coalesce(length({c}) <= {w}, true)" for c, w in TYPED_TARGET_WIDTHS.items())}"""

BACKFILL_WORD_COUNTS_SQL = f"SELECT *, CAST({WORDS.format(c='content')} AS INTEGER) AS n_words FROM article_warehouse"

WRITE_CLUSTERED_SQL = "SELECT * FROM article_warehouse"
