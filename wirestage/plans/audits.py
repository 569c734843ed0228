"""Staging and landing audits: repeats, gaps, lateness, verdicts, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wirestage.functions.responses import parse_body, response_class
from wirestage.functions.time import utc_date
from wirestage.functions.text import is_blank, normalize_topic
from wirestage.operators.gate import staged_counts, volume_alerts, volume_gate
from wirestage.operators.landing import latest_landings, latest_settings, page_counts
from wirestage.plans import DEFAULT_LOAD_TS
from wirestage.plans.reference_sql import (
    ALL_ARTICLES_CTES,
    LOAD_TS,
    PUBLISHED,
    READABLE,
    STAGE_CTES,
    STAGING_COLS,
    TOPIC,
    VERDICT_CTES,
)
from wirestage.schemas import PAGE_KEY, REQUEST_KEY, STAGING_COLUMNS
from wirestage.session import workspace
from wirestage.sinks.batches import read_by_batch, write_by_batch
from wirestage.sources import responses
from wirestage.sources.tables import read_table


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_articles").select(*STAGING_COLUMNS)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "response_pages")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_requests")


# --- staging rows -----------------------------------------------------------


def late_articles(spark: SparkSession, tables_dir: str, window_days: int = 30) -> DataFrame:
    """Staged articles published before the search window or after extraction."""
    s = _staged(spark, tables_dir).where(F.col("publishedat").isNotNull())
    window_start = F.col("load_timestamp") - F.expr(f"INTERVAL {int(window_days) * 24} HOURS")
    lateness = (
        F.when(F.col("publishedat") < window_start, F.lit("old"))
        .when(F.col("publishedat") > F.col("load_timestamp"), F.lit("future"))
    )
    return s.select(*REQUEST_KEY, "url", "publishedat", "load_timestamp", lateness.alias("lateness")).where(
        F.col("lateness").isNotNull()
    )


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows per request, as extracted and after removing repeats."""
    per_row = _staged(spark, tables_dir).groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*REQUEST_KEY).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def url_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that arrived with two or more titles within one run."""
    s = _staged(spark, tables_dir).where(F.col("url").isNotNull())
    pairs = s.groupBy("batch_id", "url", "title").agg(F.count(F.lit(1)).alias("_n"))
    per_url = pairs.groupBy("batch_id", "url").agg(
        F.count(F.lit(1)).alias("n_titles"), F.sum("_n").cast("long").alias("n_rows")
    )
    return per_url.where(F.col("n_titles") >= 2)


def check_staging_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article keys (batch, topic, language, url) that are NULL or repeated."""
    from wirestage.operators.contracts import check_primary_key

    return check_primary_key(_staged(spark, tables_dir), REQUEST_KEY + ["url"])


# Columns profiled for missing and blank values.
PROFILED_COLUMNS = ["author", "content", "description", "publishedat", "title", "url", "source_name", "source_id"]


def null_profile_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank counts per run and column of the staging table.

    One pass with conditional counts per batch (a partial aggregate), then
    the small per-batch result is unpivoted to one row per column.
    """
    s = _staged(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in PROFILED_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}"))
        blank = F.lit(0) if c == "publishedat" else F.count(F.when(is_blank(c), 1))
        aggs.append(blank.cast("long").alias(f"blank__{c}"))
    wide = s.groupBy("batch_id").agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"null__{c}").alias("n_null"),
                F.col(f"blank__{c}").alias("n_blank"),
            )
            for c in PROFILED_COLUMNS
        ]
    )
    return wide.select("batch_id", "n_rows", F.inline(entries)).select(
        "batch_id", "column_name", "n_rows", "n_null", "n_blank"
    )


# --- gate -------------------------------------------------------------------


def volume_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per request from the staging table; writes the verdict table
    and the released rows of passing requests."""
    from wirestage.operators.gate import release_passing

    staged = _staged(spark, tables_dir)
    verdicts = volume_gate(staged_counts(staged), latest_settings(_requests(spark, tables_dir)))
    root = workspace(spark, "volume_gate")
    write_by_batch(verdicts, f"{root}/verdicts", verdicts)
    written = read_by_batch(spark, f"{root}/verdicts", verdicts.schema)
    release_passing(staged, written).write.mode("overwrite").parquet(f"{root}/released")
    return written.select(*REQUEST_KEY, "n_rows", "min_rows", "passed")


def volume_alerts_job(spark: SparkSession, tables_dir: str, at=DEFAULT_LOAD_TS) -> DataFrame:
    """One alert per failed request, appended to the alerts table."""
    verdicts = volume_gate(staged_counts(_staged(spark, tables_dir)), latest_settings(_requests(spark, tables_dir)))
    root = workspace(spark, "volume_alerts")
    volume_alerts(verdicts, at).write.mode("append").parquet(f"{root}/alerts")
    return spark.read.parquet(f"{root}/alerts")


def gate_pass_rate_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each normalized topic and language passes the gate."""
    verdicts = volume_gate(staged_counts(_staged(spark, tables_dir)), latest_settings(_requests(spark, tables_dir)))
    grouped = verdicts.groupBy(normalize_topic("topic").alias("topic"), "language").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("passed"), 1)).alias("n_passed"),
    )
    return grouped.select(
        "topic",
        "language",
        "n_requests",
        "n_passed",
        (F.col("n_requests") - F.col("n_passed")).alias("n_failed"),
        (F.col("n_passed") / F.col("n_requests")).cast("double").alias("pass_rate"),
    )


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged row of a request accounted for: repeated, incomplete,
    loaded or held back by the gate."""
    staged = _staged(spark, tables_dir)
    per_row = staged.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    incomplete = F.col("author").isNull() | F.col("description").isNull()
    per_request = per_row.groupBy(*REQUEST_KEY).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(incomplete, 1)).alias("incomplete"),
    )
    verdicts = volume_gate(per_request.select(*REQUEST_KEY, "n_rows"), latest_settings(_requests(spark, tables_dir)))
    joined = verdicts.join(per_request.drop("n_rows"), REQUEST_KEY, "left")
    distinct = F.coalesce(F.col("_distinct"), F.lit(0))
    incomplete_n = F.coalesce(F.col("incomplete"), F.lit(0))
    complete = distinct - incomplete_n
    return joined.select(
        *REQUEST_KEY,
        "passed",
        F.col("n_rows").alias("staged"),
        (F.col("n_rows") - distinct).cast("long").alias("duplicates"),
        incomplete_n.cast("long").alias("incomplete"),
        F.when(F.col("passed"), complete).otherwise(0).cast("long").alias("loaded"),
        F.when(F.col("passed"), 0).otherwise(complete).cast("long").alias("gated_out"),
    )


def run_verdicts(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    """Verdict per request computed from the landed pages; written as a table."""
    from wirestage.plans.staging import stage

    st = stage(_pages(spark, tables_dir), _requests(spark, tables_dir), load_ts)
    verdicts = volume_gate(staged_counts(st.rows), st.settings)
    root = workspace(spark, "run_verdicts")
    write_by_batch(verdicts, f"{root}/verdicts", st.settings)
    return read_by_batch(spark, f"{root}/verdicts", verdicts.schema).select(*REQUEST_KEY, "n_rows", "min_rows", "passed")


# --- landed pages -----------------------------------------------------------


def page_plan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages against the plan: missing, extra and repeated pages."""
    pages = _pages(spark, tables_dir)
    settings = latest_settings(_requests(spark, tables_dir))
    counts = page_counts(latest_landings(pages), settings)
    per_page = pages.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("_landings"))
    n = F.col("n_pages")
    within = (F.col("page") >= 1) & (F.col("page") <= n)
    per_request = (
        per_page.join(counts.select(*REQUEST_KEY, "n_pages"), REQUEST_KEY, "inner")
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count(F.lit(1)).alias("landed_pages"),
            F.count(F.when(within, 1)).alias("_within"),
            F.count(F.when(F.col("page") > n, 1)).alias("_above"),
            F.count(F.when(n.isNull() & (F.col("page") != 1), 1)).alias("_not_first"),
            F.sum("_landings").alias("_landings"),
        )
    )
    joined = counts.select(*REQUEST_KEY, "n_pages").join(per_request, REQUEST_KEY, "left")
    landed = F.coalesce(F.col("landed_pages"), F.lit(0))
    return joined.select(
        *REQUEST_KEY,
        F.col("n_pages").cast("int").alias("n_pages"),
        landed.cast("int").alias("landed_pages"),
        F.when(n.isNull(), 0).otherwise(n - F.coalesce(F.col("_within"), F.lit(0))).cast("int").alias("missing_pages"),
        F.when(n.isNull(), F.coalesce(F.col("_not_first"), F.lit(0)))
        .otherwise(F.coalesce(F.col("_above"), F.lit(0)))
        .cast("int")
        .alias("extra_pages"),
        (F.coalesce(F.col("_landings"), F.lit(0)) - landed).cast("int").alias("repeat_landings"),
    )


def landing_delay_per_request(spark: SparkSession, tables_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Time from request to last landing per request, flagging late ones."""
    pages = _pages(spark, tables_dir)
    settings = latest_settings(_requests(spark, tables_dir))
    fetch = pages.groupBy(*REQUEST_KEY).agg(
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")
    )
    joined = settings.select(*REQUEST_KEY, "requested_at").join(fetch, REQUEST_KEY, "inner")
    diff = F.unix_micros("last_fetch") - F.unix_micros("requested_at")
    # Whole seconds rounded down (toward the past for negative delays).
    seconds = ((diff - F.pmod(diff, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    late = F.col("last_fetch") > F.col("requested_at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    return joined.select(
        *REQUEST_KEY,
        "requested_at",
        "first_fetch",
        "last_fetch",
        seconds.alias("delay_seconds"),
        late.alias("late"),
    )


def fetch_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages per UTC fetch date and response class."""
    pages = _pages(spark, tables_dir)
    classified = pages.select(
        utc_date("fetched_at").alias("fetch_date"), response_class(parse_body("body")).alias("response_class")
    )
    return classified.groupBy("fetch_date", "response_class").agg(F.count(F.lit(1)).alias("n_pages"))


def parse_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.parse_responses(_pages(spark, tables_dir))


def classify_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.classify_responses(_pages(spark, tables_dir))


def explode_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.explode_articles(_pages(spark, tables_dir))


def flatten_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.flatten_source(_pages(spark, tables_dir))


def parse_published_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.parse_published_times(_pages(spark, tables_dir))


def unparseable_publish_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.unparseable_publish_times(_pages(spark, tables_dir))


def select_feed_job(spark: SparkSession, tables_dir: str, topic: str = "open data", language: str = "en") -> DataFrame:
    return responses.select_feed(_pages(spark, tables_dir), topic, language)


# --- staging row steps ----------------------------------------------------------


def dedup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wirestage.operators.cleaning import dedup_rows

    return dedup_rows(_staged(spark, tables_dir))


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wirestage.operators.cleaning import drop_incomplete

    return drop_incomplete(_staged(spark, tables_dir))


def stamp_load_time_job(spark: SparkSession, tables_dir: str, load_ts=DEFAULT_LOAD_TS) -> DataFrame:
    from wirestage.operators.cleaning import stamp_load_time

    return stamp_load_time(_staged(spark, tables_dir), load_ts).select(*STAGING_COLUMNS)


def tag_topic_job(spark: SparkSession, tables_dir: str, topic: str = "open data") -> DataFrame:
    from wirestage.operators.cleaning import tag_topic

    return tag_topic(_staged(spark, tables_dir), topic).select(*STAGING_COLUMNS)


def scan_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wirestage.sources.tables import scan_table

    return scan_table(spark, f"{tables_dir.rstrip('/')}/staged_articles.parquet").select(*STAGING_COLUMNS)


def assign_record_ids_job(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Gap-free ids for every staged row in the documented total order."""
    from wirestage.operators.contracts import assign_record_ids

    order = [
        "publishedat", "batch_id", "topic", "language", "url", "title", "author",
        "description", "content", "source_name", "source_id", "load_timestamp",
    ]
    return assign_record_ids(_staged(spark, tables_dir), order, start)


# --- reference SQL (DuckDB) -------------------------------------------------

LATE_ARTICLES_SQL = """SELECT batch_id, topic, language, url, publishedat, load_timestamp,
  CASE WHEN publishedat < load_timestamp - INTERVAL 720 HOURS THEN 'old' ELSE 'future' END AS lateness
FROM staged_articles
WHERE publishedat IS NOT NULL
  AND (publishedat < load_timestamp - INTERVAL 720 HOURS OR publishedat > load_timestamp)"""

COUNT_ROWS_SQL = f"""SELECT batch_id, topic, language, sum(n) AS n_rows, count(*) AS n_distinct
FROM (SELECT {STAGING_COLS}, count(*) AS n FROM staged_articles GROUP BY ALL) GROUP BY batch_id, topic, language"""

URL_TITLE_CONFLICTS_SQL = """SELECT batch_id, url,
  count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_titles, count(*) AS n_rows
FROM staged_articles WHERE url IS NOT NULL GROUP BY batch_id, url
HAVING count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) >= 2"""

CHECK_PRIMARY_KEY_SQL = """SELECT batch_id, topic, language, url, count(*) AS n_rows
FROM staged_articles GROUP BY batch_id, topic, language, url
HAVING count(*) > 1 OR batch_id IS NULL OR topic IS NULL OR language IS NULL OR url IS NULL"""

NULL_PROFILE_BY_BATCH_SQL = " UNION ALL ".join(
    f"""SELECT batch_id, '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  {"0" if c == "publishedat" else f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]*'))"} AS n_blank
FROM staged_articles GROUP BY batch_id"""
    for c in PROFILED_COLUMNS
)

# Settings and verdicts over the staging table.
_STAGED_VERDICT_CTES = f"""
settings AS (
  SELECT batch_id, topic, language, requested_at, min_rows, max_pages FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, topic, language
      ORDER BY requested_at DESC, min_rows DESC NULLS LAST, max_pages DESC NULLS LAST) AS rn
    FROM news_requests) WHERE rn = 1),
staged AS (SELECT * FROM staged_articles),
{VERDICT_CTES}"""

VOLUME_GATE_SQL = f"WITH {_STAGED_VERDICT_CTES} SELECT * FROM verdicts"

GATE_PASS_RATE_BY_TOPIC_SQL = f"""WITH {_STAGED_VERDICT_CTES}
SELECT {TOPIC.format(t="topic")} AS topic, language, count(*) AS n_requests,
       count(*) FILTER (WHERE passed) AS n_passed, count(*) FILTER (WHERE NOT passed) AS n_failed,
       count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM verdicts GROUP BY ALL"""

BATCH_RECONCILIATION_SQL = f"""WITH {_STAGED_VERDICT_CTES},
dist AS (SELECT DISTINCT {STAGING_COLS} FROM staged_articles),
per AS (
  SELECT batch_id, topic, language, count(*) AS n_distinct,
         count(*) FILTER (WHERE author IS NULL OR description IS NULL) AS n_incomplete
  FROM dist GROUP BY ALL)
SELECT v.batch_id, v.topic, v.language, v.passed, v.n_rows AS staged,
       v.n_rows - coalesce(p.n_distinct, 0) AS duplicates,
       coalesce(p.n_incomplete, 0) AS incomplete,
       CASE WHEN v.passed THEN coalesce(p.n_distinct - p.n_incomplete, 0) ELSE 0 END AS loaded,
       CASE WHEN v.passed THEN 0 ELSE coalesce(p.n_distinct - p.n_incomplete, 0) END AS gated_out
FROM verdicts v LEFT JOIN per p USING (batch_id, topic, language)"""

RUN_VERDICTS_SQL = f"WITH {STAGE_CTES}, {VERDICT_CTES} SELECT * FROM verdicts"

PAGE_PLAN_AUDIT_SQL = f"""WITH {STAGE_CTES},
per_page AS (SELECT batch_id, topic, language, page, count(*) AS landings FROM response_pages GROUP BY ALL),
per_req AS (
  SELECT p.batch_id, p.topic, p.language, count(*) AS landed_pages,
         count(*) FILTER (WHERE p.page BETWEEN 1 AND pl.n_pages) AS within,
         count(*) FILTER (WHERE p.page > pl.n_pages) AS above,
         count(*) FILTER (WHERE pl.n_pages IS NULL AND p.page <> 1) AS not_first,
         sum(p.landings) AS landings
  FROM per_page p JOIN plan pl USING (batch_id, topic, language) GROUP BY ALL)
SELECT pl.batch_id, pl.topic, pl.language, pl.n_pages,
       CAST(coalesce(r.landed_pages, 0) AS INTEGER) AS landed_pages,
       CAST(CASE WHEN pl.n_pages IS NULL THEN 0 ELSE pl.n_pages - coalesce(r.within, 0) END AS INTEGER) AS missing_pages,
       CAST(CASE WHEN pl.n_pages IS NULL THEN coalesce(r.not_first, 0) ELSE coalesce(r.above, 0) END AS INTEGER) AS extra_pages,
       CAST(coalesce(r.landings, 0) - coalesce(r.landed_pages, 0) AS INTEGER) AS repeat_landings
FROM plan pl LEFT JOIN per_req r USING (batch_id, topic, language)"""

LANDING_DELAY_PER_REQUEST_SQL = f"""WITH {STAGE_CTES},
fetches AS (SELECT batch_id, topic, language, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
          FROM response_pages GROUP BY ALL)
SELECT s.batch_id, s.topic, s.language, s.requested_at, f.first_fetch, f.last_fetch,
       CAST(floor((epoch_us(f.last_fetch) - epoch_us(s.requested_at)) / 1000000.0) AS BIGINT) AS delay_seconds,
       f.last_fetch > s.requested_at + INTERVAL 24 HOURS AS late
FROM settings s JOIN fetches f USING (batch_id, topic, language)"""

_CLASS = (
    "CASE WHEN NOT {r} THEN 'error' WHEN CAST(json_extract(body, '$.totalResults') AS BIGINT) = 0 THEN 'empty' "
    "WHEN CAST(json_extract(body, '$.totalResults') AS BIGINT) <= 100 THEN 'single_page' ELSE 'multi_page' END"
).format(r=READABLE.format(b="body"))

CLASSIFY_RESPONSES_SQL = f"""SELECT batch_id, topic, language, page, fetched_at, {_CLASS} AS response_class
FROM response_pages"""

FETCH_STATUS_DAILY_SQL = f"""SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, {_CLASS} AS response_class,
       count(*) AS n_pages
FROM response_pages GROUP BY ALL"""

PARSE_RESPONSES_SQL = f"""SELECT batch_id, topic, language, page, fetched_at, {READABLE.format(b="body")} AS readable,
  CASE WHEN {READABLE.format(b="body")} THEN CAST(json_extract(body, '$.totalResults') AS BIGINT) END AS total_results,
  CASE WHEN {READABLE.format(b="body")} THEN CAST(coalesce(json_array_length(body, '$.articles'), 0) AS INTEGER) END AS n_articles
FROM response_pages"""

EXPLODE_ARTICLES_SQL = f"""WITH {ALL_ARTICLES_CTES}
SELECT batch_id, topic, language, page, fetched_at, position,
       json_extract_string(a, '$.source.id') AS source_id,
       json_extract_string(a, '$.source.name') AS source_name,
       json_extract_string(a, '$.author') AS author,
       json_extract_string(a, '$.title') AS title,
       json_extract_string(a, '$.description') AS description,
       json_extract_string(a, '$.url') AS url,
       json_extract_string(a, '$.urlToImage') AS url_to_image,
       json_extract_string(a, '$.publishedAt') AS published_at,
       json_extract_string(a, '$.content') AS content
FROM all_articles"""

FLATTEN_SOURCE_SQL = f"""WITH {ALL_ARTICLES_CTES}
SELECT batch_id, topic, language, page, position,
       json_extract_string(a, '$.source.name') AS source_name,
       json_extract_string(a, '$.source.id') AS source_id
FROM all_articles"""

PARSE_PUBLISHED_SQL = f"""WITH {ALL_ARTICLES_CTES}
SELECT batch_id, topic, language, page, position,
       json_extract_string(a, '$.publishedAt') AS published_at,
       {PUBLISHED.format(p="json_extract_string(a, '$.publishedAt')")} AS publishedat
FROM all_articles"""

UNPARSEABLE_PUBLISH_TIMES_SQL = f"""SELECT batch_id, topic, language, page, position, published_at
FROM ({PARSE_PUBLISHED_SQL}) WHERE published_at IS NOT NULL AND publishedat IS NULL"""

SELECT_FEED_SQL = "SELECT * FROM response_pages WHERE topic = 'open data' AND language = 'en'"

DEDUP_ROWS_SQL = f"SELECT DISTINCT {STAGING_COLS} FROM staged_articles"

DROP_INCOMPLETE_SQL = f"SELECT {STAGING_COLS} FROM staged_articles WHERE author IS NOT NULL AND description IS NOT NULL"

STAMP_LOAD_TIME_SQL = f"SELECT * REPLACE ({LOAD_TS} AS load_timestamp) FROM (SELECT {STAGING_COLS} FROM staged_articles)"

TAG_TOPIC_SQL = f"SELECT * REPLACE ('open data' AS topic) FROM (SELECT {STAGING_COLS} FROM staged_articles)"

SCAN_TABLE_SQL = f"SELECT {STAGING_COLS} FROM staged_articles"

ASSIGN_RECORD_IDS_SQL = f"""SELECT row_number() OVER (ORDER BY publishedat NULLS FIRST, batch_id NULLS FIRST,
  topic NULLS FIRST, language NULLS FIRST, url NULLS FIRST, title NULLS FIRST, author NULLS FIRST,
  description NULLS FIRST, content NULLS FIRST, source_name NULLS FIRST, source_id NULLS FIRST,
  load_timestamp NULLS FIRST) AS idrecord, {STAGING_COLS}
FROM staged_articles"""
