"""Builders of small landed pages and requests for tests.

The articles, runs and topics are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from wirestage.schemas import LANDED_PAGE_SCHEMA, REQUEST_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 1, 2, 0, tzinfo=UTC)


def article(i: int, author="Ana Example", description="about it", content="a b c", url=None, title=None, published="2024-02-28T10:00:00Z"):
    return {
        "source": {"id": None, "name": f"Source {i % 3}"},
        "author": author,
        "title": title or f"Title {i}",
        "description": description,
        "url": url or f"https://news.example/{i}",
        "urlToImage": None,
        "publishedAt": published,
        "content": content,
    }


def body(total: int, articles) -> str:
    return json.dumps({"status": "ok", "totalResults": total, "articles": list(articles)})


def page_row(batch, topic, lang, page, text, minutes=0, status=200, error=None):
    return (batch, topic, lang, page, T0 + dt.timedelta(minutes=minutes), status, text, error)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_PAGE_SCHEMA)


def requests_df(spark, rows):
    """rows: (batch, topic, lang, max_pages, min_rows[, minutes])"""
    full = [(r[0], r[1], r[2], r[3], r[4], T0 + dt.timedelta(minutes=r[5] if len(r) > 5 else 0)) for r in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)
