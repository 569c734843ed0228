"""Text mining over the warehouse: a catalog of articles and trending words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wirestage.functions.text import normalize_topic, tokenize
from wirestage.functions.time import utc_date
from wirestage.operators.topk import top_k_per_group
from wirestage.plans.reference_sql import TOPIC
from wirestage.sources.tables import read_table

CATALOG_VALUES = [
    "author", "content", "description", "publishedat", "title", "urltoimage", "source_name", "source_id", "language",
]


def article_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per URL with its newest known values and every topic that found it.

    Each value comes from the newest row that has it, so a later load without
    an image link doesn't erase an earlier one.  Partial aggregates keep one
    row per URL and task, however often an article was loaded.
    """
    wh = read_table(spark, tables_dir, "article_warehouse").where(F.col("url").isNotNull())
    newest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("idrecord", c)))[c].alias(c) for c in CATALOG_VALUES
    ]
    return wh.groupBy("url").agg(
        *newest,
        F.array_sort(F.collect_set(normalize_topic("topic"))).alias("topics"),
        F.count(F.lit(1)).alias("n_loads"),
    )


def _with_week_before(counts: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
    """``counts`` per week beside those of the calendar week before.

    Every count is sent to its own week and to the next, then summed: one
    shuffle instead of a self-join.
    """
    both = F.inline(
        F.array(
            F.struct(F.col("week"), F.col("n").alias(now), F.lit(0).cast("long").alias(before)),
            F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("long").alias(now), F.col("n").alias(before)),
        )
    )
    return counts.select(*keys, both).groupBy(*keys, "week").agg(F.sum(now).alias(now), F.sum(before).alias(before))


def trending_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words whose share of a feed's articles rose most since the week before.

    A feed is a topic in one language; its articles are distinct URLs.  Weeks
    that follow a week without articles give no rows.
    """
    feed = ["topic", "language"]
    wh = read_table(spark, tables_dir, "article_warehouse").dropna(subset=[*feed, "url", "publishedat", "content"])
    articles = wh.select(
        normalize_topic("topic").alias("topic"),
        "language",
        F.trunc(utc_date("publishedat"), "week").alias("week"),
        "url",
        "content",
    )
    totals = articles.groupBy(*feed, "week").agg(F.countDistinct("url").alias("n"))
    totals = _with_week_before(totals, feed, "articles", "articles_before").where("articles > 0 AND articles_before > 0")
    words = articles.select(*feed, "week", "url", F.explode(F.array_distinct(tokenize("content"))).alias("term"))
    counts = words.where("term != ''").groupBy(*feed, "week", "term").agg(F.countDistinct("url").alias("n"))
    counts = _with_week_before(counts, [*feed, "term"], "n_articles", "n_before")
    # Within a feed's week all shares have the same two denominators, so
    # whole numbers order the rises exactly.
    rise = F.col("n_articles") * F.col("articles_before") - F.col("n_before") * F.col("articles")
    rising = counts.join(totals, [*feed, "week"]).withColumn("rise", rise).where("rise > 0")
    ranked = top_k_per_group(rising, [*feed, "week"], [F.col("rise").desc(), F.col("term").asc()], k)
    return ranked.select(
        *feed,
        "week",
        "rank",
        "term",
        "n_articles",
        (F.col("n_articles") / F.col("articles")).alias("share"),
        (F.col("n_before") / F.col("articles_before")).alias("prior_share"),
    )


# --- reference SQL (DuckDB) -------------------------------------------------

ARTICLE_CATALOG_SQL = f"""SELECT url,
       {", ".join(f"arg_max({c}, idrecord) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in CATALOG_VALUES)},
       coalesce(list_sort(list(DISTINCT {TOPIC.format(t="topic")}) FILTER (WHERE topic IS NOT NULL)), []) AS topics,
       count(*) AS n_loads
FROM article_warehouse WHERE url IS NOT NULL GROUP BY url"""

TRENDING_TERMS_SQL = f"""WITH articles AS (
  SELECT {TOPIC.format(t="topic")} AS topic, language, url, content,
         CAST(date_trunc('week', publishedat AT TIME ZONE 'UTC') AS DATE) AS week
  FROM article_warehouse
  WHERE topic IS NOT NULL AND language IS NOT NULL AND url IS NOT NULL AND publishedat IS NOT NULL AND content IS NOT NULL),
totals AS (SELECT topic, language, week, count(DISTINCT url) AS total FROM articles GROUP BY ALL),
words AS (
  SELECT topic, language, week, url, unnest(regexp_split_to_array(lower(content), '[ \\t\\n\\x0B\\f\\r]+')) AS term
  FROM articles),
counts AS (SELECT topic, language, week, term, count(DISTINCT url) AS n FROM words WHERE term <> '' GROUP BY ALL),
shares AS (
  SELECT c.topic, c.language, c.week, c.term, c.n, t.total, coalesce(b.n, 0) AS n_before, p.total AS total_before
  FROM counts c JOIN totals t USING (topic, language, week)
  JOIN totals p ON p.topic = c.topic AND p.language = c.language AND p.week = c.week - 7
  LEFT JOIN counts b ON b.topic = c.topic AND b.language = c.language AND b.week = c.week - 7 AND b.term = c.term)
SELECT topic, language, week, rank, term, n AS n_articles, n / total AS share, n_before / total_before AS prior_share
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY topic, language, week
        ORDER BY n * total_before - n_before * total DESC, term) AS INTEGER) AS rank
      FROM shares WHERE n * total_before > n_before * total)
WHERE rank <= 10"""
