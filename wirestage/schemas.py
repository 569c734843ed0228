"""Schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Key of one search request: a run id, the phrase searched and the language.
REQUEST_KEY = ["batch_id", "topic", "language"]

# Key of one landed page of a request.
PAGE_KEY = REQUEST_KEY + ["page"]

# Articles per response page of the search API.
PAGE_SIZE = 100

# Nested article as the search API delivers it.  Field names keep the wire
# spelling (camel case); JSON field matching is case-sensitive.
SOURCE_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ARTICLE_TYPE = T.StructType(
    [
        T.StructField("source", SOURCE_TYPE),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("urlToImage", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

# One response body.  Declared once so that a page whose every author is NULL
# parses like any other page (no per-page inference).
RESPONSE_TYPE = T.StructType(
    [
        T.StructField("totalResults", T.LongType()),
        T.StructField("articles", T.ArrayType(ARTICLE_TYPE)),
    ]
)

# Flat staging row, in table order.
STAGING_COLUMNS = [
    "batch_id",
    "topic",
    "language",
    "author",
    "content",
    "description",
    "publishedat",
    "title",
    "url",
    "source_name",
    "source_id",
    "load_timestamp",
]

STAGING_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampType() if c in ("publishedat", "load_timestamp") else T.StringType())
        for c in STAGING_COLUMNS
    ]
)

# Staging row plus the word count, as the final cleaning job loads it.
LOADED_COLUMNS = STAGING_COLUMNS + ["n_words"]

# Warehouse table, in table order.
WAREHOUSE_COLUMNS = [
    "idrecord",
    "author",
    "content",
    "description",
    "publishedat",
    "title",
    "url",
    "urltoimage",
    "source_name",
    "source_id",
    "load_timestamp",
    "topic",
    "batch_id",
    "language",
]

# Declared VARCHAR widths of the warehouse text columns.
WAREHOUSE_WIDTHS = {
    "author": 1000,
    "content": 1000,
    "description": 1000,
    "title": 1000,
    "url": 1000,
    "urltoimage": 1000,
    "source_name": 256,
    "source_id": 256,
    "topic": 250,
}

# Declared types of the typed warehouse target: bounded text for the article
# fields and the topic; other text columns stay plain strings.
TYPED_TARGET_WIDTHS = {
    "author": 1000,
    "content": 1000,
    "description": 1000,
    "title": 1000,
    "url": 1000,
    "topic": 250,
}

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("max_pages", T.IntegerType()),
        T.StructField("min_rows", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

COUNT_SCHEMA = T.StructType([*(T.StructField(c, T.StringType()) for c in REQUEST_KEY), T.StructField("n_rows", T.LongType())])

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("min_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

LANDED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LOADED_SCHEMA = T.StructType(STAGING_SCHEMA.fields + [T.StructField("n_words", T.IntegerType())])
