"""Cleaning and loading: staging rows to the article warehouse.

``clean`` is the heart of the load: exact dedup over all staging columns,
then the NULL filter, then restamping and word counts.  Catalyst pushes the
NULL filter below the dedup aggregate and into the scan, so the one shuffle
of the load carries only complete rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from wirestage.operators.cleaning import add_word_count, dedup_rows, drop_incomplete, stamp_load_time
from wirestage.operators.contracts import assign_record_ids, check_primary_key, check_widths
from wirestage.operators.articles import flatten_for_direct_load
from wirestage.operators.gate import release_passing, staged_counts, volume_alerts, volume_gate
from wirestage.plans import DEFAULT_LOAD_TS
from wirestage.plans.reference_sql import CLEANED_CTE, PUBLISHED, STAGE_CTES, STAGING_COLS, VERDICT_CTES
from wirestage.plans.staging import read_staging, run_batches, stage, write_stage
from wirestage.schemas import (
    COUNT_SCHEMA,
    LOADED_COLUMNS,
    LOADED_SCHEMA,
    REQUEST_KEY,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    WAREHOUSE_COLUMNS,
    WAREHOUSE_WIDTHS,
)
from wirestage.session import workspace
from wirestage.sinks.batches import append_load, batch_table, load_table, read_by_batch, replace_batches, write_by_batch
from wirestage.sinks.tables import append_table, create_empty_table, lasting_table, table_name
from wirestage.sources.tables import read_table, scan_table


def clean(staged: DataFrame, load_ts=DEFAULT_LOAD_TS, enrich: bool = True) -> DataFrame:
    """Distinct, complete staging rows, restamped with word counts.

    Repeats are judged on all staging columns before restamping, so rows
    that differ only in their old load time both stay.  ``enrich=False``
    gives the earlier job: rows returned unchanged, no restamp, no count.
    """
    rows = drop_incomplete(dedup_rows(staged.select(*STAGING_COLUMNS)))
    if not enrich:
        return rows
    return add_word_count(stamp_load_time(rows, load_ts)).select(*LOADED_COLUMNS)


def new_warehouse_table(spark: SparkSession, root: str) -> str:
    """The final-generation warehouse table under ``root`` (staging columns
    plus ``n_words``), whose batches can be replaced."""
    return batch_table(spark, "warehouse", root, LOADED_SCHEMA)


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*LOADED_COLUMNS)


def clean_and_load(
    spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS, root: str | None = None, token: str | None = None
) -> DataFrame:
    """Clean the whole staging table and append it to the warehouse.

    Reads the staging table in parallel, counts the rows left after dedup
    (observed during the write, not by a second pass), appends and returns
    the warehouse.  Loads with the same ``root`` share one warehouse; one
    that is tried again with the same ``token`` adds its rows once.
    """
    staged = scan_table(spark, f"{tables_dir.rstrip('/')}/staged_articles.parquet")
    root = root or workspace(spark, "clean_and_load")
    warehouse = load_table(spark, "cleaned_articles", root, LOADED_SCHEMA)
    seen = Observation("dedup")
    distinct = dedup_rows(staged.select(*STAGING_COLUMNS)).observe(seen, F.count(F.lit(1)).alias("n_distinct"))
    rows = add_word_count(stamp_load_time(drop_incomplete(distinct), load_ts)).select(*LOADED_COLUMNS)
    append_load(rows, warehouse, token)
    spark.createDataFrame([(int(seen.get["n_distinct"]),)], "n_distinct long").write.mode("overwrite").parquet(
        f"{root}/dedup_count"
    )
    return read_loaded(spark, warehouse)


def clean_and_load_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier cleaning job: dedup and NULL filter, rows loaded unchanged."""
    staged = scan_table(spark, f"{tables_dir.rstrip('/')}/staged_articles.parquet")
    warehouse = create_empty_table(spark, STAGING_SCHEMA, table_name("warehouse"))
    append_table(clean(staged, enrich=False), warehouse)
    return spark.table(warehouse).select(*STAGING_COLUMNS)


def gated_load(
    spark: SparkSession,
    tables_dir: str,
    load_ts=DEFAULT_LOAD_TS,
    root: str | None = None,
    warehouse_table: str | None = None,
) -> DataFrame:
    """The daily run end to end.

    1. Stage the landed pages (staging rows replace each batch present;
       unreadable pages the run depends on are quarantined).
    2. Gate every request on its staged row count (strictly more than its
       threshold) and write the verdicts.
    3. Write one alert per failed request.
    4. Clean the staged rows of passing requests and replace the warehouse
       rows of every batch of the run, so a rerun never loads a batch twice.

    Rows of failing requests stay in staging only.  Returns the rows loaded
    by this run.
    """
    pages = read_table(spark, tables_dir, "response_pages")
    requests = read_table(spark, tables_dir, "news_requests")
    root = root or workspace(spark, "gated_load")
    return run_gated_load(spark, pages, requests, root, load_ts, warehouse_table)


def run_gated_load(
    spark: SparkSession,
    pages: DataFrame,
    requests: DataFrame,
    root: str,
    load_ts=DEFAULT_LOAD_TS,
    warehouse_table: str | None = None,
    staging_table: str | None = None,
) -> DataFrame:
    """``gated_load`` over given pages and requests, writing under ``root``."""
    loaded, _, batches = gate_runs(spark, pages, requests, root, load_ts, staging_table)
    warehouse_table = warehouse_table or new_warehouse_table(spark, root)
    replace_batches(loaded, warehouse_table, batches)
    return read_loaded(spark, warehouse_table).join(batches, "batch_id", "left_semi").select(*LOADED_COLUMNS)


def gate_runs(
    spark: SparkSession, pages: DataFrame, requests: DataFrame, root: str, load_ts=DEFAULT_LOAD_TS, staging_table: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stage and gate runs, and write their verdicts and alerts under ``root``.

    Returns the cleaned rows of passing requests, the verdicts and the batches.
    """
    st = stage(pages, requests, load_ts, keep=True)
    written = write_stage(spark, st, root, staging_table)
    batches = run_batches(st)
    staged = read_staging(spark, written["staging"]).join(batches, "batch_id", "left_semi")
    verdicts = volume_gate(read_by_batch(spark, written["counts"], COUNT_SCHEMA), st.settings)
    write_by_batch(verdicts, f"{root}/verdicts", batches)
    verdicts = read_by_batch(spark, f"{root}/verdicts", verdicts.schema).join(batches, "batch_id", "left_semi")
    write_by_batch(volume_alerts(verdicts, load_ts), f"{root}/alerts", batches)
    return clean(release_passing(staged, verdicts), load_ts), verdicts, batches


def load_run_history(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Load the daily runs into one warehouse that starts as ``article_warehouse``.

    A passing request's rows replace those it had; all others stay.  Runs
    touch only their own batches, so all are loaded in one pass and their
    order shows in the record ids alone.  Calls with the same ``root`` share
    the warehouse, its ids and the staging table.
    """
    pages = read_table(spark, tables_dir, "response_pages")
    requests = read_table(spark, tables_dir, "news_requests")
    start_rows = read_table(spark, tables_dir, "article_warehouse").select(*WAREHOUSE_COLUMNS)
    start_rows = start_rows.withColumn("n_words", F.lit(None).cast("int"))
    root = root or workspace(spark, "load_run_history")
    warehouse = batch_table(spark, "history", root, start_rows.schema)
    if spark.table(warehouse).isEmpty():
        replace_batches(start_rows, warehouse, start_rows)

    loaded, verdicts, batches = gate_runs(spark, pages, requests, root, load_ts)
    started = requests.groupBy("batch_id").agg(F.min("requested_at").alias("run_started"))
    new_rows = loaded.withColumn("urltoimage", F.lit(None).cast("string")).join(started, "batch_id")
    start = spark.table(warehouse).agg(F.coalesce(F.max("idrecord"), F.lit(0)) + 1).first()[0]
    numbered = assign_record_ids(new_rows, ["run_started", *RECORD_ID_ORDER], start).drop("run_started")
    replaced = verdicts.where("passed").select(*REQUEST_KEY)
    kept = spark.table(warehouse).join(batches, "batch_id", "left_semi").join(replaced, REQUEST_KEY, "left_anti")
    replace_batches(kept.unionByName(numbered), warehouse, batches)
    return spark.table(warehouse).select(*start_rows.columns)


def direct_load(spark: SparkSession, tables_dir: str, root: str | None = None, token: str | None = None) -> DataFrame:
    """First-generation load: flatten the counted pages and append every
    article with no cleaning, image link kept, no key, time or word count.
    Loads with the same ``root`` share one warehouse, which is returned; one
    that is tried again with the same ``token`` adds its rows once."""
    pages = read_table(spark, tables_dir, "response_pages")
    requests = read_table(spark, tables_dir, "news_requests")
    rows = flatten_for_direct_load(stage(pages, requests).counted)
    warehouse = load_table(spark, "direct_articles", root or workspace(spark, "direct_load"), rows.schema)
    append_load(rows, warehouse, token)
    return spark.table(warehouse)


def replace_batch_rows(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Upsert by batch: cleaned staged rows replace every warehouse row of
    the same ``batch_id``.

    All batches are switched at once, and only those present.  New rows get
    gap-free ids after the largest existing id.
    """
    staged = read_table(spark, tables_dir, "staged_articles")
    current = read_table(spark, tables_dir, "article_warehouse").select(*WAREHOUSE_COLUMNS)
    warehouse = batch_table(spark, "warehouse", workspace(spark, "replace_batch_rows"), current.schema)
    replace_batches(current, warehouse, current)
    upsert_batches(spark, staged, warehouse, load_ts)
    return spark.table(warehouse).select(*WAREHOUSE_COLUMNS)


def upsert_batches(spark: SparkSession, staged: DataFrame, warehouse: str, load_ts=DEFAULT_LOAD_TS) -> None:
    """Replace the warehouse rows of each batch of ``staged`` by its cleaned rows."""
    start = spark.table(warehouse).agg(F.coalesce(F.max("idrecord"), F.lit(0)) + 1).first()[0]
    new_rows = clean(staged, load_ts).drop("n_words").withColumn("urltoimage", F.lit(None).cast("string"))
    numbered = assign_record_ids(new_rows, order_by=list(new_rows.columns), start=start)
    batches = staged.select("batch_id").distinct()
    replace_batches(numbered.select(*WAREHOUSE_COLUMNS), warehouse, batches)


# Order in which newly loaded rows receive their ids.
RECORD_ID_ORDER = [
    "batch_id", "topic", "language", "publishedat", "url", "title", "author",
    "description", "content", "source_name", "source_id",
]


def load_with_record_ids(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS, root: str | None = None) -> DataFrame:
    """Load cleaned staged rows with gap-free ids continuing after the
    warehouse's largest id, and after those of earlier loads to ``root``.

    Before appending, value widths are checked (violations are written to a
    report table) and the new ids are checked to be unique and not NULL.
    """
    staged = read_table(spark, tables_dir, "staged_articles")
    warehouse_ids = read_table(spark, tables_dir, "article_warehouse").select("idrecord")
    root = root or workspace(spark, "load_with_record_ids")
    schema = T.StructType([T.StructField("idrecord", T.LongType()), *LOADED_SCHEMA.fields])
    table = lasting_table(spark, "numbered", root, schema)
    start = warehouse_ids.union(spark.table(table).select("idrecord")).agg(F.coalesce(F.max("idrecord"), F.lit(0)) + 1).first()[0]
    return append_with_ids(spark, clean(staged, load_ts), root, start, table)


def append_with_ids(spark: SparkSession, rows: DataFrame, root: str, start: int, table: str | None = None) -> DataFrame:
    """Number ``rows`` from ``start``, check them, append them; return them."""
    numbered = assign_record_ids(rows, order_by=RECORD_ID_ORDER, start=start)
    numbered = numbered.select("idrecord", *LOADED_COLUMNS)
    check_widths(numbered, WAREHOUSE_WIDTHS, "chars").write.mode("append").parquet(f"{root}/width_violations")
    bad_keys = check_primary_key(numbered, ["idrecord"]).limit(1).count()
    if bad_keys:
        raise ValueError("idrecord is not unique and non-NULL; nothing was loaded")
    if table is None:
        table = create_empty_table(spark, numbered.schema, table_name("warehouse"))
    append_table(numbered, table)
    return spark.table(table).where(F.col("idrecord") >= F.lit(start)).select("idrecord", *LOADED_COLUMNS)


# --- reference SQL (DuckDB) -------------------------------------------------

# The cleaning job over the whole staging table.
CLEAN_AND_LOAD_SQL = f"""WITH to_clean AS (SELECT * FROM staged_articles), {CLEANED_CTE}
SELECT * FROM cleaned"""

# The earlier cleaning job: distinct complete rows, unchanged.
CLEAN_AND_LOAD_PLAIN_SQL = f"""SELECT DISTINCT {STAGING_COLS} FROM staged_articles
WHERE author IS NOT NULL AND description IS NOT NULL"""

# The daily run: cleaned staged rows of the requests that pass the gate.
GATED_LOAD_SQL = f"""WITH {STAGE_CTES}, {VERDICT_CTES},
to_clean AS (
  SELECT s.* FROM staged s
  WHERE EXISTS (SELECT 1 FROM verdicts v WHERE v.passed AND v.batch_id = s.batch_id
                AND v.topic = s.topic AND v.language = s.language)),
{CLEANED_CTE}
SELECT * FROM cleaned"""

# First-generation load: every article of the counted pages, image kept.
DIRECT_LOAD_SQL = f"""WITH {STAGE_CTES}
SELECT json_extract_string(a, '$.author') AS author,
       json_extract_string(a, '$.content') AS content,
       json_extract_string(a, '$.description') AS description,
       {PUBLISHED.format(p="json_extract_string(a, '$.publishedAt')")} AS publishedat,
       json_extract_string(a, '$.title') AS title,
       json_extract_string(a, '$.url') AS url,
       json_extract_string(a, '$.urlToImage') AS urltoimage,
       json_extract_string(a, '$.source.name') AS source_name,
       json_extract_string(a, '$.source.id') AS source_id
FROM counted_articles"""

# Cleaned rows numbered after the warehouse's largest id.
LOAD_WITH_RECORD_IDS_SQL = f"""WITH to_clean AS (SELECT * FROM staged_articles), {CLEANED_CTE}
SELECT (SELECT coalesce(max(idrecord), 0) FROM article_warehouse)
       + row_number() OVER (ORDER BY batch_id NULLS FIRST, topic NULLS FIRST, language NULLS FIRST,
         publishedat NULLS FIRST, url NULLS FIRST, title NULLS FIRST, author NULLS FIRST,
         description NULLS FIRST, content NULLS FIRST, source_name NULLS FIRST, source_id NULLS FIRST) AS idrecord,
       *
FROM cleaned"""

# The starting warehouse with the rows of passing requests replaced by those
# of the runs, numbered run after run.
LOAD_RUN_HISTORY_SQL = f"""WITH {STAGE_CTES}, {VERDICT_CTES},
to_clean AS (SELECT s.* FROM staged s SEMI JOIN (FROM verdicts WHERE passed) USING (batch_id, topic, language)),
{CLEANED_CTE},
runs AS (SELECT batch_id, min(requested_at) AS run_started FROM news_requests GROUP BY batch_id)
SELECT {", ".join(WAREHOUSE_COLUMNS)}, CAST(NULL AS INTEGER) AS n_words
FROM article_warehouse ANTI JOIN (FROM verdicts WHERE passed) USING (batch_id, topic, language)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(idrecord), 0) FROM article_warehouse)
       + row_number() OVER (ORDER BY run_started, batch_id, {", ".join(f"{c} NULLS FIRST" for c in RECORD_ID_ORDER[1:])}) AS idrecord,
       CAST(NULL AS VARCHAR) AS urltoimage, cleaned.*
FROM cleaned JOIN runs USING (batch_id)"""
