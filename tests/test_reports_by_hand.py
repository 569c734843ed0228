"""Reports over a few made-up rows, with the expected rows worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tests.pages import T0, body, page_row, pages_df, requests_df
from wirestage.plans import audits, reports, tables
from wirestage.schemas import STAGING_COLUMNS, STAGING_SCHEMA, WAREHOUSE_COLUMNS

EARLY, LATE = T0, T0 + dt.timedelta(days=1)
WAREHOUSE_SCHEMA = T.StructType(
    [T.StructField("idrecord", T.LongType())]
    + [T.StructField(c, T.TimestampType() if c in ("publishedat", "load_timestamp") else T.StringType()) for c in WAREHOUSE_COLUMNS[1:]]
)


def rows_of(df):
    naive = lambda v: v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v
    return sorted((tuple(naive(v) for v in r) for r in df.collect()), key=str)


def save(spark, folder, name, columns, schema, rows):
    full = [tuple(r.get(c) for c in columns) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def warehouse(spark, scratch):
    one = dict(url="u1", title="x", source_name="S", source_id="b", batch_id="b1", publishedat=LATE, load_timestamp=EARLY, content="a b")
    rows = [
        one | dict(idrecord=7),
        one | dict(idrecord=3),
        one | dict(idrecord=4, batch_id="b2", source_id="B", load_timestamp=LATE, publishedat=EARLY),
        one | dict(idrecord=5, batch_id=None, source_id=None, load_timestamp=LATE),
        dict(idrecord=8, url="u2", source_name="s", batch_id="b1"),
        dict(idrecord=9, batch_id="b1"),
        dict(idrecord=10, batch_id="b1"),
    ]
    save(spark, scratch, "article_warehouse", WAREHOUSE_COLUMNS, WAREHOUSE_SCHEMA, rows)
    return scratch


def test_source_dimension(spark, warehouse):
    assert rows_of(reports.source_dimension(spark, warehouse)) == [("S", ["B", "b"], 4, EARLY, LATE), ("s", [], 1, None, None)]


def test_cross_batch_repeats(spark, warehouse):
    assert rows_of(reports.cross_batch_repeats(spark, warehouse)) == [("u1", 2, 4, EARLY, LATE)]


def test_double_loaded_rows(spark, warehouse):
    assert rows_of(reports.double_loaded_rows(spark, warehouse)) == [(3, "u1", 2), (9, None, 2)]


def test_backfill_takes_the_place_of_the_table(spark, warehouse):
    name = tables.sinks.create_table(spark.read.parquet(f"{warehouse}/article_warehouse.parquet"), tables.sinks.table_name("live"))
    tables.backfill_word_counts(spark, warehouse, name)
    counts = {r.idrecord: r.n_words for r in spark.table(name).collect()}
    assert counts == {3: 2, 4: 2, 5: 2, 7: 2, 8: -1, 9: -1, 10: -1}


def staged(batch, published, **values):
    return dict(batch_id=batch, topic="t", language="en", url="u", publishedat=published, load_timestamp=LATE, author="a", description="d") | values


def test_late_articles(spark, scratch):
    limit, second = LATE - dt.timedelta(days=30), dt.timedelta(seconds=1)
    rows = [staged("b", p) for p in (limit, limit - second, LATE, LATE + second, None)]
    save(spark, scratch, "staged_articles", STAGING_COLUMNS, STAGING_SCHEMA, rows)
    key = ("b", "t", "en", "u")
    assert rows_of(audits.late_articles(spark, scratch)) == sorted(
        [(*key, limit - second, LATE, "old"), (*key, LATE + second, LATE, "future")], key=str
    )


def test_batch_reconciliation(spark, scratch):
    rows = [staged(b, EARLY) for b in ("b1", "b1", "b2", "b2")]
    rows += [staged(b, EARLY, author=None) for b in ("b1", "b2")]
    save(spark, scratch, "staged_articles", STAGING_COLUMNS, STAGING_SCHEMA, rows)
    requests_df(spark, [("b1", "t", "en", None, 2), ("b2", "t", "en", None, 3), ("b3", "t", "en", None, 0)]).write.parquet(f"{scratch}/news_requests.parquet")
    assert rows_of(audits.batch_reconciliation(spark, scratch)) == [
        ("b1", "t", "en", True, 3, 1, 1, 1, 0),
        ("b2", "t", "en", False, 3, 1, 1, 0, 1),
        ("b3", "t", "en", False, 0, 0, 0, 0, 0),
    ]


def test_page_plan_and_landing_delay(spark, scratch):
    day = 24 * 60
    landed = [
        page_row("b1", "t", "en", 1, body(250, []), minutes=5),
        page_row("b1", "t", "en", 1, body(250, []), minutes=day),
        page_row("b1", "t", "en", 4, body(250, []), minutes=6),
        page_row("b2", "t", "en", 1, "{", minutes=day + 1),
        page_row("b2", "t", "en", 2, body(250, []), minutes=1),
        page_row("b9", "t", "en", 1, body(1, [])),
    ]
    pages_df(spark, landed).write.parquet(f"{scratch}/response_pages.parquet")
    requests = [("b1", "t", "en", None, 1), ("b2", "t", "en", None, 1), ("b3", "t", "en", 2, 1)]
    requests_df(spark, requests).write.parquet(f"{scratch}/news_requests.parquet")
    assert rows_of(audits.page_plan_audit(spark, scratch)) == [
        ("b1", "t", "en", 3, 2, 2, 1, 1),
        ("b2", "t", "en", None, 2, 0, 1, 0),
        ("b3", "t", "en", None, 0, 0, 0, 0),
    ]
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    assert rows_of(audits.landing_delay_per_request(spark, scratch)) == [
        ("b1", "t", "en", T0, at(5), at(day), day * 60, False),
        ("b2", "t", "en", T0, at(1), at(day + 1), day * 60 + 60, True),
    ]
