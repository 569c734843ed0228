"""Landed response pages: decoding bodies and exploding their articles.

Each function is a narrow transformation (no shuffle): a page is decoded in
the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wirestage.functions.responses import answer_of, is_readable, parse_body, response_class
from wirestage.functions.time import parse_published
from wirestage.schemas import REQUEST_KEY


def parse_responses(pages: DataFrame) -> DataFrame:
    """Each landing with its reported total and article count.

    ``readable`` is true for a JSON object with an integer ``totalResults``;
    ``total_results`` and ``n_articles`` are NULL otherwise.  A missing or
    null articles list counts 0 articles.
    """
    parsed = pages.withColumn("_parsed", parse_body("body"))
    readable = is_readable(F.col("_parsed"))
    return parsed.select(
        *REQUEST_KEY,
        "page",
        "fetched_at",
        readable.alias("readable"),
        F.when(readable, F.col("_parsed.totalResults")).alias("total_results"),
        F.when(readable & F.col("_parsed.articles").isNull(), 0)
        .when(readable, F.size(F.col("_parsed.articles")))
        .cast("int")
        .alias("n_articles"),
    )


def classify_responses(pages: DataFrame) -> DataFrame:
    """Label every landing ``empty``, ``single_page``, ``multi_page`` or ``error``."""
    return pages.select(
        *REQUEST_KEY,
        "page",
        "fetched_at",
        response_class(parse_body("body")).alias("response_class"),
    )


def explode_articles(pages: DataFrame, keep: tuple[str, ...] = ("page", "fetched_at")) -> DataFrame:
    """One row per article of every readable landing, raw fields as delivered.

    ``position`` is the 0-based index in the page's articles list.  Pages
    whose list is absent, null or empty give no rows.  Null elements of the
    list count as articles with every field NULL.
    """
    parsed = pages.select(*REQUEST_KEY, *keep, answer_of(pages).alias("_parsed"))
    readable = parsed.where(is_readable(F.col("_parsed")))
    exploded = readable.select(
        *REQUEST_KEY,
        *keep,
        F.posexplode(F.col("_parsed.articles")).alias("position", "_a"),
    )
    return exploded.select(
        *REQUEST_KEY,
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("_a.source.id").alias("source_id"),
        F.col("_a.source.name").alias("source_name"),
        F.col("_a.author").alias("author"),
        F.col("_a.title").alias("title"),
        F.col("_a.description").alias("description"),
        F.col("_a.url").alias("url"),
        F.col("_a.urlToImage").alias("url_to_image"),
        F.col("_a.publishedAt").alias("published_at"),
        F.col("_a.content").alias("content"),
    )


def flatten_source(pages: DataFrame) -> DataFrame:
    """The nested ``source`` of each delivered article as two flat columns."""
    return explode_articles(pages, keep=("page",)).select(
        *REQUEST_KEY, "page", "position", "source_name", "source_id"
    )


def parse_published_times(pages: DataFrame) -> DataFrame:
    """Every delivered article's raw publish text and its UTC timestamp."""
    return explode_articles(pages, keep=("page",)).select(
        *REQUEST_KEY,
        "page",
        "position",
        "published_at",
        parse_published("published_at").alias("publishedat"),
    )


def unparseable_publish_times(pages: DataFrame) -> DataFrame:
    """Delivered articles whose publish text is present but unreadable."""
    return (
        parse_published_times(pages)
        .where(F.col("published_at").isNotNull() & F.col("publishedat").isNull())
        .select(*REQUEST_KEY, "page", "position", "published_at")
    )


def select_feed(pages: DataFrame, topic: str = "open data", language: str = "en") -> DataFrame:
    """Landings of one topic and language, compared exactly.

    The predicate is on plain columns, so it reaches the Parquet scan (and
    prunes partitions when the landing table is partitioned by them).
    """
    return pages.where((F.col("topic") == F.lit(topic)) & (F.col("language") == F.lit(language)))
