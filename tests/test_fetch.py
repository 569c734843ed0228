"""Paginated scan over a table transport built from small made-up pages."""

import io
import json
import urllib.error

from tests.pages import article, body, page_row, pages_df, requests_df
from wirestage.sources.rest import _redact, fetch_pages, http_transport, open_url, recorded_transport, table_transport


def service(spark):
    return pages_df(
        spark,
        [
            page_row("b1", "t", "en", 1, body(250, [article(i) for i in range(100)])),
            page_row("b1", "t", "en", 3, body(250, [article(i) for i in range(200, 250)])),
            page_row("b1", "t", "en", 4, body(250, [])),
            page_row("b1", "cut", "en", 1, '{"status":"ok","totalResults":4'),
            page_row("b1", "cut", "en", 2, body(400, [article(1)])),
            page_row("b1", "zero", "en", 1, body(0, [])),
        ],
    )


def test_fetch_pages_plans_from_page_one(spark, scratch):
    reqs = requests_df(spark, [("b1", "t", "en", None, 1), ("b1", "cut", "en", None, 1), ("b1", "zero", "en", 3, 1), ("b1", "gone", "en", 2, 1)])
    got = fetch_pages(spark, reqs, table_transport(service(spark)), f"{scratch}/landing")
    rows = {(r["topic"], r["page"]): (r["status"], r["body"] is not None, r["error"]) for r in got.collect()}
    assert rows == {
        ("t", 1): (200, True, None),
        ("t", 2): (None, False, "missing"),
        ("t", 3): (200, True, None),
        ("cut", 1): (200, True, None),
        ("zero", 1): (200, True, None),
        ("gone", 1): (None, False, "missing"),
    }
    again = fetch_pages(spark, reqs, table_transport(service(spark)), f"{scratch}/landing")
    assert again.count() == len(rows)
    # Pages without a readable body were asked again; good bodies landed once.
    landed = spark.read.parquet(f"{scratch}/landing").where("readable")
    assert landed.count() == landed.select("batch_id", "topic", "language", "page").distinct().count()


def test_failed_calls_are_tried_again_and_good_bodies_reused(spark, scratch):
    # Made-up recording: page 1 times out once, page 2 fails in the first run.
    good = lambda n: body(150, [article(n)])
    calls = [("b1", "t", "en", 1, 1, None, None, "timed out"), ("b1", "t", "en", 1, 2, 200, good(1), None), ("b1", "t", "en", 2, 1, 500, "{}", "HTTP 500")]
    schema = "batch_id string, topic string, language string, page int, attempt int, status int, body string, error string"
    reqs = requests_df(spark, [("b1", "t", "en", None, 1)])
    fetch = lambda recorded: {
        r.page: (r.attempts, r.status, r.body)
        for r in fetch_pages(spark, reqs, recorded_transport(spark.createDataFrame(recorded, schema)), f"{scratch}/retry", calls=2).collect()
    }
    assert fetch(calls) == {1: (2, 200, good(1)), 2: (2, None, None)}
    later = [("b1", "t", "en", 1, 1, 200, good(9), None), ("b1", "t", "en", 2, 1, 200, good(2), None)]
    assert fetch(later) == {1: (2, 200, good(1)), 2: (1, 200, good(2))}


def test_later_calls_do_not_plan_again(spark, scratch):
    asked, answer = [], table_transport(service(spark))

    def watched(wanted):
        asked.append(wanted._jdf.queryExecution().optimizedPlan().toString())
        return answer(wanted)

    reqs = requests_df(spark, [("b1", "t", "en", None, 1), ("b1", "cut", "en", None, 1)])
    got = fetch_pages(spark, reqs, watched, f"{scratch}/landing", calls=2)
    assert len(asked) == 4 and not any(step in plan for plan in asked for step in ("Join", "Aggregate"))
    assert "Aggregate" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.topic, r.page, r.attempts) for r in got.collect()} == {("t", 1, 1), ("t", 2, 2), ("t", 3, 1), ("cut", 1, 2)}


def test_repeated_requests_ask_once_and_those_without_topic_give_nothing(spark, scratch):
    reqs = requests_df(spark, [("b1", "t", "en", None, 1)] * 2 + [("b1", "t", "en", 3, 1, 5), ("b1", None, "en", None, 1)])
    for _ in range(2):
        got = fetch_pages(spark, reqs, table_transport(service(spark)), f"{scratch}/landing", calls=1)
        assert sorted((r.topic, r.page, r.error) for r in got.collect()) == [("t", 1, None), ("t", 2, "missing"), ("t", 3, None)]
    landed = spark.read.parquet(f"{scratch}/landing").groupBy("topic", "page").count().collect()
    assert {(r.topic, r.page): r["count"] for r in landed} == {("t", 1): 1, ("t", 2): 2, ("t", 3): 1, (None, 1): 2}


def test_api_key_is_redacted():
    text = "GET https://api.example/v2/everything?q=x&apiKey=SECRET123&page=2 failed: SECRET123"
    out = _redact(text, "SECRET123")
    assert "SECRET123" not in out and "apiKey=***" in out


def test_http_transport_turns_failures_into_rows(spark):
    # No server listens on this made-up local address, so every call fails
    # fast; the failure must become a row, with the key kept out of it.
    wanted = spark.createDataFrame([("b1", "t", "en", 1), ("b1", "t", "en", 2)], "batch_id string, topic string, language string, page int")
    rows = http_transport("http://127.0.0.1:9/v2/everything", "SECRETKEY", timeout=2.0, tasks=2)(wanted).collect()
    assert len(rows) == 2
    assert all(r["status"] is None and r["body"] is None and r["error"] for r in rows)
    assert all("SECRETKEY" not in r["error"] for r in rows)


def test_client_builds_requests_and_tries_again(spark, scratch):
    """Made-up service: it fails at first, and its answers quote the request."""

    def echo(url, timeout, row):
        if row["attempt"] == 1:
            raise ConnectionResetError(f"reset: {url}")
        return 200, body(60, [article(1, content=url)]), None

    reqs = requests_df(spark, [("b1", "öpen data&x", "en", None, 1)])
    sizes = spark.createDataFrame([("b1", "öpen data&x", "en", 50)], "batch_id string, topic string, language string, page_size int")
    rows = fetch_pages(spark, reqs, http_transport("https://api.example/v2", "SECRETKEY", opener=echo), f"{scratch}/a", page_sizes=sizes).collect()
    urls = {r.page: json.loads(r.body)["articles"][0]["content"] for r in rows}
    asked = "https://api.example/v2?q=%C3%B6pen+data%26x&language=en&apiKey=***"
    assert urls == {1: f"{asked}&pageSize=50", 2: f"{asked}&page=2&pageSize=50"} and {r.attempts for r in rows} == {2}
    landed = spark.read.parquet(f"{scratch}/a").where("NOT readable").collect()
    assert [r.error for r in landed if r.page == 1] == [f"reset: {asked}&pageSize=50"]


def test_http_errors_are_answers(monkeypatch):
    def refuse(url, timeout):
        raise urllib.error.HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b'{"status":"error"}'))

    monkeypatch.setattr("urllib.request.urlopen", refuse)
    assert open_url("https://api.example/v2", 1.0, {}) == (429, '{"status":"error"}', "HTTP 429")
