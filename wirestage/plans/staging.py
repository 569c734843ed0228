"""Staging: landed response pages to flat staging rows.

Plan of ``stage``:

    response_pages --latest per page, decode--> latest answers --> page 1 totals
    news_requests  --max per key--------------> latest settings --------'   |
                                                           planned page counts
    latest answers --join on request key, 1 <= page <= n--> counted pages
    counted pages --explode articles, parse time, stamp--> staging rows

A load that writes several tables keeps the latest answers first
(``keep_latest``): each body is decoded once, and only pages that landed more
than once have their bodies shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from wirestage.functions.responses import parse_body, unreadable_reason
from wirestage.operators.articles import normalize_articles
from wirestage.operators.gate import staged_counts
from wirestage.operators.landing import (
    counted_landings,
    latest_landings,
    latest_settings,
    page_counts,
)
from wirestage.plans import DEFAULT_LOAD_TS
from wirestage.plans.reference_sql import (
    ALL_ARTICLES_CTES,
    LOAD_TS,
    PUBLISHED,
    READABLE,
    STAGE_CTES,
    STAGING_COLS,
)
from wirestage.schemas import PAGE_KEY, REQUEST_KEY, STAGING_COLUMNS, STAGING_SCHEMA
from wirestage.session import kept, workspace
from wirestage.sinks.batches import batch_table, replace_batches, write_by_batch
from wirestage.sources.tables import read_table


@dataclass
class Stage:
    """The pieces of one staging run, all lazy DataFrames."""

    settings: DataFrame  # latest settings per request
    batches: DataFrame  # batch ids of the requests
    latest: DataFrame  # latest landing per page, decoded
    counts: DataFrame  # planned page count per request
    counted: DataFrame  # latest landings of planned pages
    rows: DataFrame  # staging rows
    quarantine: DataFrame  # unreadable pages the run depended on


def decode(latest: DataFrame) -> DataFrame:
    """Landings with the decoded ``answer``, or the ``reason`` it can't be read,
    in place of the body."""
    decoded = latest.withColumn("answer", parse_body("body"))
    reason = unreadable_reason(F.col("body"), F.col("answer"))
    return decoded.select(*PAGE_KEY, "fetched_at", "status", "error", "answer", reason.alias("reason"))


def keep_latest(pages: DataFrame) -> DataFrame:
    """``decode`` of the latest landings, written once to the shared folder.

    Pages that landed once pass without a shuffle.  The keys of the others are
    written first, so that Spark knows their size and broadcasts them only if
    they are small.
    """
    pages = pages.select(*PAGE_KEY, "fetched_at", "status", "body", "error")
    again = kept(pages.groupBy(*PAGE_KEY).count().where("count > 1").select(*PAGE_KEY), "repeated-pages")
    once = pages.join(again, PAGE_KEY, "left_anti")
    latest = once.unionByName(latest_landings(pages.join(again, PAGE_KEY, "left_semi")))
    return kept(decode(latest), "latest-answers")


def quarantine(latest: DataFrame) -> DataFrame:
    """Unreadable decoded landings: ``no_body``, ``bad_json`` or ``no_total``."""
    return latest.where("reason IS NOT NULL").select(*PAGE_KEY, "fetched_at", "status", "error", "reason")


def stage(pages: DataFrame, requests: DataFrame, load_ts=DEFAULT_LOAD_TS, keep: bool = False) -> Stage:
    """Stage landed pages for the requests in ``requests``.

    Only the latest landing of a page counts; a request's latest settings
    decide its page cap; page 1's total decides how many pages count; pages
    of unknown requests are ignored; unreadable pages add no rows.  ``keep``
    writes what several of the results share first, for runs that use them:
    settings, batch ids, latest answers and page counts.
    """
    share = kept if keep else lambda df, name: df
    settings = share(latest_settings(requests), "request-settings")
    batches = share(settings.select("batch_id").distinct(), "run-batches")
    latest = keep_latest(pages) if keep else decode(latest_landings(pages))
    counts = share(page_counts(latest, settings), "page-counts")
    counted = counted_landings(latest, counts)
    rows = normalize_articles(counted, load_ts)
    # Unreadable landings are filtered before anything wide happens; only
    # those the run depends on (page 1 of a known request, or a planned
    # page) are kept, by a join with the one-row-per-request plan.
    bad = quarantine(latest).join(counts.select(*REQUEST_KEY, "n_pages"), REQUEST_KEY, "inner")
    depended_on = bad.where(
        (F.col("page") == 1) | ((F.col("page") >= 1) & (F.col("page") <= F.col("n_pages")))
    ).drop("n_pages")
    return Stage(settings, batches, latest, counts, counted, rows, depended_on)


def stage_batch_rows(pages: DataFrame, requests: DataFrame, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Just the staging rows of ``stage``."""
    return stage(pages, requests, load_ts).rows


def read_staging(spark: SparkSession, table: str) -> DataFrame:
    """A staging table in staging column order."""
    return spark.table(table).select(*STAGING_COLUMNS)


def new_staging_table(spark: SparkSession, root: str) -> str:
    """The staging table under ``root``, whose batches can be replaced."""
    return batch_table(spark, "staging", root, STAGING_SCHEMA)


def run_batches(st: Stage) -> DataFrame:
    """The batch ids a staging run covers: those of its requests."""
    return st.batches


def write_stage(spark: SparkSession, st: Stage, root: str, staging_table: str | None = None) -> dict[str, str]:
    """Persist a staging run: staging rows (replacing every batch of the
    run, so a rerun never stages twice), quarantined pages and the staged
    row count per request."""
    staging_table = staging_table or new_staging_table(spark, root)
    replace_batches(st.rows, staging_table, run_batches(st))
    quarantine_path = f"{root}/quarantine"
    write_by_batch(st.quarantine, quarantine_path, run_batches(st))
    counts_path = f"{root}/staged_counts"
    staged = read_staging(spark, staging_table).join(run_batches(st), "batch_id", "left_semi")
    write_by_batch(staged_counts(staged), counts_path, run_batches(st))
    return {"staging": staging_table, "quarantine": quarantine_path, "counts": counts_path}


def stage_batch(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Stage the landed pages of a folder of tables and return the staging rows.

    Writes the staging table (replacing each batch present), the quarantined
    pages and the per-request counts under a fresh folder of the shared root.
    """
    pages = read_table(spark, tables_dir, "response_pages")
    requests = read_table(spark, tables_dir, "news_requests")
    root = workspace(spark, "stage_batch")
    written = write_stage(spark, stage(pages, requests, load_ts, keep=True), root)
    return read_staging(spark, written["staging"])


def normalize_landed_articles(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Every article of every readable landing as a staging row (no planning)."""
    return normalize_articles(read_table(spark, tables_dir, "response_pages"), load_ts)


def plan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages every request fetches: 1..ceil(total/100), capped."""
    from wirestage.operators.landing import plan_pages as plan

    pages = read_table(spark, tables_dir, "response_pages")
    requests = read_table(spark, tables_dir, "news_requests")
    return plan(page_counts(latest_landings(pages), latest_settings(requests)))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest landings that cannot be read, with the reason; also written to
    their own table."""
    pages = read_table(spark, tables_dir, "response_pages")
    root = workspace(spark, "quarantine")
    quarantine(decode(latest_landings(pages))).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the paginated scan for every request, answered by the landed pages.

    The earlier landings stand in for the remote service; the fetched bodies
    are landed once under a fresh folder and returned.
    """
    from wirestage.sources.rest import fetch_pages as scan, table_transport

    pages = read_table(spark, tables_dir, "response_pages")
    requests = read_table(spark, tables_dir, "news_requests")
    root = workspace(spark, "fetch_pages")
    # A table gives the same answer however often it is asked.
    return scan(spark, requests, table_transport(pages), f"{root}/landing", calls=1).drop("attempts")


def http_fetch_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the paginated scan of the search service on recorded answers.

    Each request asks for its own page size, and failed calls are tried
    again.  Scans with the same ``root`` share the bodies they landed.
    """
    from wirestage.sources.rest import fetch_pages as scan, recorded_transport

    requests, sizes, answers = (
        read_table(spark, tables_dir, t) for t in ("news_requests", "request_page_sizes", "http_answers")
    )
    root = root or workspace(spark, "http_fetch_pages")
    return scan(spark, requests, recorded_transport(answers), f"{root}/landing", page_sizes=sizes)


# --- reference SQL (DuckDB) -------------------------------------------------

# Staging rows of the landed pages.
STAGE_BATCH_SQL = f"WITH {STAGE_CTES} SELECT {STAGING_COLS} FROM staged"

# Every article of every readable landing as a staging row.
NORMALIZE_ARTICLES_SQL = f"""WITH {ALL_ARTICLES_CTES}
SELECT batch_id, topic, language,
       json_extract_string(a, '$.author') AS author,
       json_extract_string(a, '$.content') AS content,
       json_extract_string(a, '$.description') AS description,
       {PUBLISHED.format(p="json_extract_string(a, '$.publishedAt')")} AS publishedat,
       json_extract_string(a, '$.title') AS title,
       json_extract_string(a, '$.url') AS url,
       json_extract_string(a, '$.source.name') AS source_name,
       json_extract_string(a, '$.source.id') AS source_id,
       {LOAD_TS} AS load_timestamp
FROM all_articles"""

# Pages each request fetches.
PLAN_PAGES_SQL = f"""WITH {STAGE_CTES}
SELECT batch_id, topic, language, CAST(unnest(range(1, n_pages + 1)) AS INTEGER) AS page,
       total_results, n_pages
FROM plan WHERE n_pages > 0"""

# Unreadable latest landings with their reason.
QUARANTINE_BAD_PAGES_SQL = f"""WITH {STAGE_CTES}
SELECT batch_id, topic, language, page, fetched_at, status, error,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            ELSE 'no_total' END AS reason
FROM latest WHERE NOT readable"""

# Pages the paginated scan fetches, answered by the latest landings.
FETCH_PAGES_SQL = f"""WITH {STAGE_CTES},
wanted AS (
  SELECT batch_id, topic, language, 1 AS page FROM settings
  UNION ALL
  SELECT batch_id, topic, language, CAST(unnest(range(2, n_pages + 1)) AS INTEGER) AS page
  FROM plan WHERE n_pages > 1)
SELECT w.batch_id, w.topic, w.language, CAST(w.page AS INTEGER) AS page, l.status, l.body,
       CASE WHEN l.page IS NULL THEN 'missing' ELSE l.error END AS error
FROM wanted w LEFT JOIN latest l
  ON l.batch_id = w.batch_id AND l.topic = w.topic AND l.language = w.language AND l.page = w.page"""

# Pages the scan of the service fetches, with the last of up to three calls.
HTTP_FETCH_PAGES_SQL = f"""WITH {STAGE_CTES},
answers AS (
  SELECT * FROM (SELECT *, {READABLE.format(b="body")} AS good, row_number() OVER (
      PARTITION BY batch_id, topic, language, page, attempt
      ORDER BY body DESC NULLS LAST, status DESC NULLS LAST, error DESC NULLS LAST) AS rn
    FROM http_answers) WHERE rn = 1 AND attempt BETWEEN 1 AND 3),
calls AS (
  SELECT batch_id, topic, language, page, coalesce(min(attempt) FILTER (WHERE good), 3) AS attempts
  FROM answers GROUP BY ALL),
sizes AS (
  SELECT batch_id, topic, language, max(page_size) AS page_size FROM request_page_sizes WHERE page_size >= 1 GROUP BY ALL),
first_pages AS (
  SELECT s.batch_id, s.topic, s.language, s.max_pages, coalesce(z.page_size, 100) AS page_size,
         CASE WHEN a.good THEN CAST(json_extract(a.body, '$.totalResults') AS BIGINT) END AS total
  FROM settings s LEFT JOIN sizes z USING (batch_id, topic, language)
  LEFT JOIN calls c ON c.batch_id = s.batch_id AND c.topic = s.topic AND c.language = s.language AND c.page = 1
  LEFT JOIN answers a ON a.batch_id = s.batch_id AND a.topic = s.topic AND a.language = s.language
    AND a.page = 1 AND a.attempt = c.attempts),
wanted AS (
  SELECT batch_id, topic, language, 1 AS page FROM first_pages
  UNION ALL
  SELECT batch_id, topic, language, unnest(range(2, CAST(least(ceil(total / page_size), coalesce(max_pages, 1e9)) AS BIGINT) + 1))
  FROM first_pages WHERE total IS NOT NULL)
SELECT w.batch_id, w.topic, w.language, CAST(w.page AS INTEGER) AS page, CAST(coalesce(c.attempts, 3) AS INTEGER) AS attempts,
       a.status, a.body, CASE WHEN a.page IS NULL THEN 'missing' ELSE a.error END AS error
FROM wanted w LEFT JOIN calls c USING (batch_id, topic, language, page)
LEFT JOIN answers a ON a.batch_id = w.batch_id AND a.topic = w.topic AND a.language = w.language
  AND a.page = w.page AND a.attempt = coalesce(c.attempts, 3)"""
