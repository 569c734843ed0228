"""Warehouse reports: volumes, top lists, text mining and profiles.

Every report is a grouped aggregate whose partial step runs before the
shuffle, so a hot source, topic or URL costs one shuffled row per task; top
lists use a per-group row limit that Spark applies before the shuffle too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wirestage.functions.time import utc_date
from wirestage.functions.text import lower_text, normalize_topic, tokenize, word_count
from wirestage.operators.topk import top_k_per_group
from wirestage.plans.reference_sql import TOPIC, WORDS
from wirestage.schemas import WAREHOUSE_WIDTHS
from wirestage.sources.tables import read_table


def _warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_warehouse")


def articles_per_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct URLs per source and UTC publish date (NULLs are groups)."""
    wh = _warehouse(spark, tables_dir)
    return wh.groupBy("source_name", utc_date("publishedat").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("url").alias("n_urls"),
    )


def articles_per_topic_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per normalized topic and UTC publish date."""
    wh = _warehouse(spark, tables_dir).where(F.col("topic").isNotNull() & F.col("publishedat").isNotNull())
    return wh.groupBy(
        normalize_topic("topic").alias("topic"), utc_date("publishedat").alias("publish_date")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def latest_articles_per_topic(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most recently published articles of every normalized topic."""
    wh = _warehouse(spark, tables_dir).where(F.col("topic").isNotNull() & F.col("publishedat").isNotNull())
    rows = wh.select(normalize_topic("topic").alias("topic"), "idrecord", "publishedat", "title", "url")
    ranked = top_k_per_group(
        rows,
        ["topic"],
        [F.col("publishedat").desc(), F.col("url").asc_nulls_last(), F.col("idrecord").asc()],
        k,
    )
    return ranked.select("topic", "rank", "idrecord", "publishedat", "title", "url")


def top_sources_per_topic(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` sources with most rows in every normalized topic."""
    wh = _warehouse(spark, tables_dir).where(F.col("topic").isNotNull() & F.col("source_name").isNotNull())
    counts = wh.groupBy(normalize_topic("topic").alias("topic"), "source_name").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    ranked = top_k_per_group(counts, ["topic"], [F.col("n_rows").desc(), F.col("source_name").asc()], k)
    return ranked.select("topic", "rank", "source_name", "n_rows")


def top_terms_per_topic(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words of content per topic.

    Words are counted per (topic, term) with a partial aggregate, so the
    exploded words never cross the shuffle one by one.
    """
    wh = _warehouse(spark, tables_dir).where(F.col("topic").isNotNull() & F.col("content").isNotNull())
    words = wh.select(normalize_topic("topic").alias("topic"), F.explode(tokenize("content")).alias("term"))
    counts = words.where(F.col("term") != "").groupBy("topic", "term").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["topic"], [F.col("n").desc(), F.col("term").asc()], k)
    return ranked.select("topic", "rank", "term", "n")


def word_count_stats_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum word count of content per source."""
    wh = _warehouse(spark, tables_dir).where(F.col("content").isNotNull() & F.col("source_name").isNotNull())
    n = word_count("content")
    return wh.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg(n).cast("double").alias("avg_words"),
        F.min(n).cast("int").alias("min_words"),
        F.max(n).cast("int").alias("max_words"),
    )


def approx_distinct_authors_per_source(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per source, with exact row counts.

    The sketch is merged across tasks, so memory per source is fixed however
    many authors a source has.
    """
    wh = _warehouse(spark, tables_dir).where(F.col("source_name").isNotNull())
    return wh.groupBy("source_name").agg(
        F.approx_count_distinct("author", rsd).cast("double").alias("approx_authors"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def publish_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours from publication to load.

    ``percentile_approx`` keeps a mergeable sketch per topic (rank error about
    ``1 / accuracy``), so a hot topic is summarised without sorting its rows.
    """
    wh = _warehouse(spark, tables_dir).where(
        F.col("topic").isNotNull() & F.col("publishedat").isNotNull() & F.col("load_timestamp").isNotNull()
    )
    lag = (F.unix_micros("load_timestamp") - F.unix_micros("publishedat")) / F.lit(3_600_000_000.0)
    rows = wh.select(normalize_topic("topic").alias("topic"), lag.alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9], accuracy)
    return rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "topic",
        "n_rows",
        F.col("_q")[0].cast("double").alias("p50_hours"),
        F.col("_q")[1].cast("double").alias("p90_hours"),
    )


def source_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source name: its ids, article count and publish range.

    Distinct (source, id) pairs are formed first, so the id list of a source
    is built from its few distinct ids, never from its rows.
    """
    wh = _warehouse(spark, tables_dir).where(F.col("source_name").isNotNull())
    per_source = wh.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.min("publishedat").alias("first_published"),
        F.max("publishedat").alias("last_published"),
    )
    ids = (
        wh.where(F.col("source_id").isNotNull())
        .select("source_name", "source_id")
        .distinct()
        .groupBy("source_name")
        .agg(F.array_sort(F.collect_list("source_id")).alias("source_ids"))
    )
    return per_source.join(ids, "source_name", "left").select(
        "source_name",
        F.coalesce(F.col("source_ids"), F.array().cast("array<string>")).alias("source_ids"),
        "n_articles",
        "first_published",
        "last_published",
    )


def cross_batch_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs loaded by two or more runs, with their row count and load range."""
    wh = _warehouse(spark, tables_dir).where(F.col("url").isNotNull())
    per_url = wh.groupBy("url").agg(
        F.countDistinct("batch_id").alias("n_batches"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
    )
    return per_url.where(F.col("n_batches") >= 2)


def double_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of warehouse rows equal in everything but their record id."""
    wh = _warehouse(spark, tables_dir)
    others = [c for c in wh.columns if c != "idrecord"]
    groups = wh.groupBy(*others).agg(F.min("idrecord").alias("first_idrecord"), F.count(F.lit(1)).alias("n_rows"))
    return groups.where(F.col("n_rows") >= 2).select("first_idrecord", "url", "n_rows")


def lower_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content and its lower-cased copy; the stored content is unchanged."""
    wh = _warehouse(spark, tables_dir)
    return wh.select("idrecord", "content", lower_text("content").alias("content_lower"))


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased content split at runs of ASCII white space."""
    wh = _warehouse(spark, tables_dir)
    return wh.select("idrecord", tokenize("content").alias("words"))


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count of every warehouse article's content, -1 for NULL."""
    wh = _warehouse(spark, tables_dir)
    return wh.select("idrecord", word_count("content").alias("n_words"))


def preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest warehouse articles, NULL times last, ties by id."""
    from wirestage.operators.cleaning import preview

    wh = _warehouse(spark, tables_dir).select("idrecord", "publishedat", "source_name", "title")
    return preview(wh, n, [F.col("publishedat").desc_nulls_last(), F.col("idrecord").asc()])


def check_widths_job(spark: SparkSession, tables_dir: str, unit: str = "chars") -> DataFrame:
    """Warehouse values too long for their declared widths."""
    from wirestage.operators.contracts import check_widths
    from wirestage.schemas import WAREHOUSE_WIDTHS

    return check_widths(_warehouse(spark, tables_dir), WAREHOUSE_WIDTHS, unit)


def drop_columns_job(spark: SparkSession, tables_dir: str, names=("URLTOIMAGE", "Source")) -> DataFrame:
    """The warehouse without the named columns (names matched ignoring case)."""
    from wirestage.operators.cleaning import drop_columns

    return drop_columns(_warehouse(spark, tables_dir), *names)


# Caller's SELECT used by ``scan_query`` when none is given: article volume
# and latest publish time per source.
DEFAULT_WAREHOUSE_QUERY = (
    "SELECT source_name, count(*) AS n_rows, max(publishedat) AS last_published "
    "FROM article_warehouse GROUP BY source_name"
)


def scan_query_job(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_WAREHOUSE_QUERY) -> DataFrame:
    """Run a caller's SELECT against the warehouse and return its rows."""
    from wirestage.sources.tables import scan_query

    return scan_query(spark, sql, {"article_warehouse": _warehouse(spark, tables_dir)})


# --- reference SQL (DuckDB) -------------------------------------------------

ARTICLES_PER_SOURCE_DAY_SQL = """SELECT source_name, CAST(timezone('UTC', publishedat) AS DATE) AS publish_date,
       count(*) AS n_rows, count(DISTINCT url) AS n_urls
FROM article_warehouse GROUP BY ALL"""

ARTICLES_PER_TOPIC_DAY_SQL = f"""SELECT {TOPIC.format(t="topic")} AS topic,
       CAST(timezone('UTC', publishedat) AS DATE) AS publish_date, count(*) AS n_rows
FROM article_warehouse WHERE topic IS NOT NULL AND publishedat IS NOT NULL GROUP BY ALL"""

LATEST_ARTICLES_PER_TOPIC_SQL = f"""SELECT topic, rank, idrecord, publishedat, title, url FROM (
  SELECT {TOPIC.format(t="topic")} AS topic, idrecord, publishedat, title, url,
         CAST(row_number() OVER (PARTITION BY {TOPIC.format(t="topic")}
              ORDER BY publishedat DESC, url ASC NULLS LAST, idrecord ASC) AS INTEGER) AS rank
  FROM article_warehouse WHERE topic IS NOT NULL AND publishedat IS NOT NULL)
WHERE rank <= 5"""

TOP_SOURCES_PER_TOPIC_SQL = f"""SELECT topic, rank, source_name, n_rows FROM (
  SELECT topic, source_name, n_rows,
         CAST(row_number() OVER (PARTITION BY topic ORDER BY n_rows DESC, source_name ASC) AS INTEGER) AS rank
  FROM (SELECT {TOPIC.format(t="topic")} AS topic, source_name, count(*) AS n_rows
        FROM article_warehouse WHERE topic IS NOT NULL AND source_name IS NOT NULL GROUP BY ALL))
WHERE rank <= 3"""

TOP_TERMS_PER_TOPIC_SQL = f"""WITH words AS (
  SELECT {TOPIC.format(t="topic")} AS topic,
         unnest(regexp_split_to_array(lower(content), '[ \\t\\n\\x0B\\f\\r]+')) AS term
  FROM article_warehouse WHERE topic IS NOT NULL AND content IS NOT NULL),
counts AS (SELECT topic, term, count(*) AS n FROM words WHERE term <> '' GROUP BY ALL)
SELECT topic, rank, term, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, term ASC) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10"""

WORD_COUNT_STATS_BY_SOURCE_SQL = f"""SELECT source_name, count(*) AS n_articles,
       avg({WORDS.format(c="content")}) AS avg_words,
       CAST(min({WORDS.format(c="content")}) AS INTEGER) AS min_words,
       CAST(max({WORDS.format(c="content")}) AS INTEGER) AS max_words
FROM article_warehouse WHERE content IS NOT NULL AND source_name IS NOT NULL GROUP BY source_name"""

SOURCE_DIMENSION_SQL = """SELECT source_name,
       coalesce(list_sort(list(DISTINCT source_id) FILTER (WHERE source_id IS NOT NULL)), []) AS source_ids,
       count(*) AS n_articles, min(publishedat) AS first_published, max(publishedat) AS last_published
FROM article_warehouse WHERE source_name IS NOT NULL GROUP BY source_name"""

CROSS_BATCH_REPEATS_SQL = """SELECT url, count(DISTINCT batch_id) AS n_batches, count(*) AS n_rows,
       min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM article_warehouse WHERE url IS NOT NULL GROUP BY url HAVING count(DISTINCT batch_id) >= 2"""

DOUBLE_LOADED_ROWS_SQL = """SELECT min(idrecord) AS first_idrecord, url, count(*) AS n_rows
FROM article_warehouse
GROUP BY author, content, description, publishedat, title, url, urltoimage, source_name, source_id,
         load_timestamp, topic, batch_id, language
HAVING count(*) >= 2"""

LOWER_TEXT_SQL = "SELECT idrecord, content, lower(content) AS content_lower FROM article_warehouse"

TOKENIZE_SQL = (
    "SELECT idrecord, regexp_split_to_array(lower(content), '[ \\t\\n\\x0B\\f\\r]+') AS words FROM article_warehouse"
)

WORD_COUNT_SQL = f"SELECT idrecord, CAST({WORDS.format(c='content')} AS INTEGER) AS n_words FROM article_warehouse"

PREVIEW_SQL = """SELECT idrecord, publishedat, source_name, title FROM article_warehouse
ORDER BY publishedat DESC NULLS LAST, idrecord ASC LIMIT 20"""

CHECK_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT idrecord, '{c}' AS column_name, {w} AS width, CAST(length({c}) AS INTEGER) AS value_length "
    f"FROM article_warehouse WHERE length({c}) > {w}"
    for c, w in WAREHOUSE_WIDTHS.items()
)

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (urltoimage) FROM article_warehouse"


def warehouse_growth_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct URLs each run loaded into the warehouse, with its
    load time and publish range; runs loaded twice show two load times, and
    requested runs that loaded nothing show 0 rows."""
    wh = _warehouse(spark, tables_dir).where(F.col("batch_id").isNotNull())
    runs = read_table(spark, tables_dir, "news_requests").select("batch_id").union(wh.select("batch_id")).distinct()
    loaded = wh.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("url").alias("n_urls"),
        F.countDistinct("load_timestamp").alias("n_loads"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.min("publishedat").alias("first_published"),
        F.max("publishedat").alias("last_published"),
    )
    return runs.join(loaded, "batch_id", "left").fillna(0, ["n_rows", "n_urls", "n_loads"])


WAREHOUSE_GROWTH_BY_RUN_SQL = """SELECT batch_id, count(w.idrecord) AS n_rows, count(DISTINCT url) AS n_urls,
       count(DISTINCT load_timestamp) AS n_loads, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
       min(publishedat) AS first_published, max(publishedat) AS last_published
FROM (SELECT batch_id FROM news_requests UNION SELECT batch_id FROM article_warehouse WHERE batch_id IS NOT NULL) r
LEFT JOIN article_warehouse w USING (batch_id) GROUP BY batch_id"""
