"""Mapping delivered articles to staging and warehouse rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wirestage.functions.time import as_timestamp, parse_published
from wirestage.schemas import REQUEST_KEY, STAGING_COLUMNS
from wirestage.sources.responses import explode_articles


def normalize_articles(pages: DataFrame, load_ts=None) -> DataFrame:
    """Every article of every readable landing as a staging row.

    Flattens ``source``, parses the publish time, keeps the request key as the
    topic tag, stamps ``load_ts`` and leaves out the image link.  Pages of any
    size give the same columns.  No page planning: every landing counts.
    """
    articles = explode_articles(pages, keep=())
    return articles.select(
        *REQUEST_KEY,
        "author",
        "content",
        "description",
        parse_published("published_at").alias("publishedat"),
        "title",
        "url",
        "source_name",
        "source_id",
        as_timestamp(load_ts).alias("load_timestamp"),
    ).select(*STAGING_COLUMNS)


def flatten_for_direct_load(pages: DataFrame) -> DataFrame:
    """Articles in the first-generation warehouse shape: nine columns, the
    image link kept, no request key, load time or word count."""
    articles = explode_articles(pages, keep=())
    return articles.select(
        "author",
        "content",
        "description",
        parse_published("published_at").alias("publishedat"),
        "title",
        "url",
        F.col("url_to_image").alias("urltoimage"),
        "source_name",
        "source_id",
    )
