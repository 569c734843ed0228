"""Column functions on small rows built here, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wirestage.functions import (
    is_blank,
    is_readable,
    normalize_topic,
    parse_body,
    parse_published,
    response_class,
    tokenize,
    unreadable_reason,
    word_count,
)
from wirestage.functions.time import as_timestamp

UTC = dt.timezone.utc


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("a b", 2),
        ("a  b\r\nc", 3),
        (" a b ", 4),
        ("", 1),
        (" ", 2),
        ("a b", 1),
        ("a\u000bb", 2),
        ("a\tb\fc", 3),
        (None, -1),
        ("UPPER lower", 2),
    ],
)
def test_word_count(spark, text, expected):
    row = one_col(spark, [text]).select(word_count("s").alias("n")).first()
    assert row["n"] == expected


def test_word_count_keeps_null_when_asked(spark):
    row = one_col(spark, [None]).select(word_count("s", None).alias("n")).first()
    assert row["n"] is None


def test_tokenize_lowercases_and_keeps_edge_pieces(spark):
    rows = one_col(spark, [" Ça Va! ", "", None, "ÉÄ x"]).select(tokenize("s").alias("w")).collect()
    assert [r["w"] for r in rows] == [["", "ça", "va!", ""], [""], None, ["éä x"]]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-05T10:00:00Z", dt.datetime(2024, 1, 5, 10, 0, tzinfo=UTC)),
        ("2024-01-05T23:30:00-03:00", dt.datetime(2024, 1, 6, 2, 30, tzinfo=UTC)),
        ("2024-01-05T10:00:00+05:30", dt.datetime(2024, 1, 5, 4, 30, tzinfo=UTC)),
        ("2024-01-05T10:00:00.123Z", dt.datetime(2024, 1, 5, 10, 0, 0, 123000, tzinfo=UTC)),
        ("2024-01-05T10:00:00", dt.datetime(2024, 1, 5, 10, 0, tzinfo=UTC)),
        ("2024-01-05T10:00:00.1234567Z", None),
        ("2024-02-30T10:00:00Z", None),
        ("05/03/2024 10:00", None),
        ("2024-01-05", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_published(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = one_col(spark, [text]).select(F.unix_micros(parse_published("s")).alias("us")).first()["us"]
    want = None if expected is None else int(expected.timestamp() * 1_000_000)
    assert got == want


def test_zone_less_text_is_utc_whatever_the_session_zone(spark):
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = one_col(spark, ["2024-01-05T10:00:00"]).select(F.unix_micros(parse_published("s")).alias("us")).first()
        assert got["us"] == int(dt.datetime(2024, 1, 5, 10, tzinfo=UTC).timestamp() * 1_000_000)
        stamp = spark.range(1).select(F.unix_micros(as_timestamp("2024-07-01 00:00:00")).alias("us")).first()
        assert stamp["us"] == int(dt.datetime(2024, 7, 1, tzinfo=UTC).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_blank_and_topic(spark):
    rows = one_col(spark, ["", " \t\n", " ", None, "x"]).select(is_blank("s").alias("b")).collect()
    assert [r["b"] for r in rows] == [True, True, False, False, False]
    topics = one_col(spark, [" Open Data ", "open data", "\tOPEN DATA\n"]).select(normalize_topic("s").alias("t"))
    assert {r["t"] for r in topics.collect()} == {"open data"}


BODIES = [
    ('{"status":"ok","totalResults":0,"articles":[]}', True, "empty", None),
    ('{"status":"ok","totalResults":100,"articles":[]}', True, "single_page", None),
    ('{"status":"ok","totalResults":101}', True, "multi_page", None),
    ('{"status":"ok","totalResults":200,"articles":[{"title":"a', False, "error", "bad_json"),
    ('{"status":"error","code":"rateLimited","message":"slow down"}', False, "error", "no_total"),
    ('{"totalResults":"12"}', False, "error", "no_total"),
    ('{"totalResults":1.5}', False, "error", "no_total"),
    ("[1, 2]", False, "error", "bad_json"),
    (None, False, "error", "no_body"),
    ('{"totalResults":1,"articles":[{"author":null,"title":"caf\\u00e9"}]}', True, "single_page", None),
]


@pytest.mark.parametrize("body, readable, cls, reason", BODIES)
def test_response_decoding(spark, body, readable, cls, reason):
    df = spark.createDataFrame([(body,)], "body string").withColumn("p", parse_body("body"))
    row = df.select(
        is_readable(F.col("p")).alias("r"),
        response_class(F.col("p")).alias("c"),
        unreadable_reason(F.col("body"), F.col("p")).alias("why"),
    ).first()
    assert (row["r"], row["c"], row["why"]) == (readable, cls, reason)


def test_utc_date_ignores_session_zone(spark):
    from wirestage.functions.time import utc_date

    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 23, 30, tzinfo=UTC),), (dt.datetime(1969, 12, 31, 23, 0, tzinfo=UTC),)], "ts timestamp")
        got = [str(r["d"]) for r in df.select(utc_date("ts").alias("d")).collect()]
        assert got == ["2024-01-05", "1969-12-31"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
