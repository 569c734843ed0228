"""Loads that run again with the same arguments, and answers that defy parsing."""

import pytest
from pyspark.sql import functions as F

from tests.pages import body, page_row, pages_df
from wirestage.functions.time import parse_published
from wirestage.plans.loading import clean_and_load, load_run_history, load_with_record_ids, run_gated_load
from wirestage.plans.staging import decode
from wirestage.schemas import VERDICT_SCHEMA
from wirestage.sinks.batches import read_by_batch, write_by_batch
from wirestage.sources.responses import parse_responses
from wirestage.streaming import jobs


def test_second_load_keeps_rows_and_continues_ids(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first = load_with_record_ids(spark, tables, root=f"{scratch}/ids").agg(F.min("idrecord"), F.max("idrecord")).first()
    second = load_with_record_ids(spark, tables, root=f"{scratch}/ids").agg(F.min("idrecord"), F.max("idrecord")).first()
    assert second[0] == first[1] + 1
    count = clean_and_load(spark, tables, root=f"{scratch}/plain").count()
    assert clean_and_load(spark, tables, root=f"{scratch}/plain").count() == 2 * count > 0
    for _ in range(2):
        assert clean_and_load(spark, tables, root=f"{scratch}/plain", token="2024-07-01").count() == 3 * count


def test_run_history_repeated_changes_only_ids(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    load = lambda: load_run_history(spark, tables, root=f"{scratch}/history")
    first, top = load().drop("idrecord").collect(), load().agg(F.max("idrecord")).first()[0]
    again = load()
    assert sorted(map(str, first)) == sorted(map(str, again.drop("idrecord").collect()))
    assert again.agg(F.max("idrecord")).first()[0] > top


def test_reports_keep_run_ids_apart_and_drop_stale_rows(spark, scratch):
    rows = spark.createDataFrame([("007", "t", "en", 1, 5, False), ("7", "t", "en", 9, 5, True)], VERDICT_SCHEMA)
    write_by_batch(rows, f"{scratch}/v", rows)
    read = lambda: {(r.batch_id, r.passed) for r in read_by_batch(spark, f"{scratch}/v", VERDICT_SCHEMA).collect()}
    assert read() == {("007", False), ("7", True)}
    write_by_batch(rows.limit(0), f"{scratch}/v", rows.where("batch_id = '007'"))
    assert read() == {("7", True)}
    write_by_batch(rows.limit(0), f"{scratch}/none", rows.limit(0))
    assert read_by_batch(spark, f"{scratch}/none", VERDICT_SCHEMA).count() == 0


def test_silent_run_gets_a_failing_verdict(spark, scratch):
    requests = spark.sql("SELECT 'b1' batch_id, 't' topic, 'en' language, 2 max_pages, 0L min_rows, timestamp'2024-03-01' requested_at")
    requests = requests.union(requests.withColumn("batch_id", F.lit("b2")))
    article = {"title": "x", "url": "u", "source": {"name": "S"}}
    landed = pages_df(spark, [page_row("b1", "t", "en", 1, body(1, [article]))])
    landed.write.partitionBy("batch_id").parquet(f"{scratch}/landing")
    for _ in range(2):
        query, path = jobs.stream_gate_verdicts(spark, f"{scratch}/landing", requests, f"{scratch}/out", f"{scratch}/ckpt")
        query.awaitTermination()
        assert {(r.batch_id, r.n_rows, r.passed) for r in jobs.read_verdicts(spark, path).collect()} == {("b1", 1, True), ("b2", 0, False)}


@pytest.mark.parametrize("text, total, articles", [('{"totalResults": 3}', 3, 0), ('{"totalResults": 3} xx', None, None)])
def test_answers_without_list_or_with_more_text(spark, text, total, articles):
    row = parse_responses(pages_df(spark, [page_row("b", "t", "en", 1, text)])).first()
    assert (row.total_results, row.n_articles) == (total, articles)


@pytest.mark.parametrize(
    "text, reason",
    [
        ("{'totalResults':3}", "bad_json"), ('{"totalResults":3}}', "bad_json"), ('{"totalResults":3}{"totalResults":4}', "bad_json"),
        ('{"totalResults":3},{"totalResults":4}', "bad_json"), ('[{"totalResults":3}]', "bad_json"), ('{"totalResults":3', "bad_json"), ("3", "bad_json"),
        ("null", "bad_json"), ("", "bad_json"), ('{"totalResults":"3"}', "no_total"), ('{"totalResults":3.5}', "no_total"), ("{}", "no_total"),
        ('{"status":{"a":1}}', "no_total"), (' {"totalResults":3}\n', None), ('{"totalResults":3,"articles":null}', None), (None, "no_body"),
    ],
)
def test_only_one_json_object_is_an_answer(spark, text, reason):
    row = decode(pages_df(spark, [page_row("b", "t", "en", 1, text)])).first()
    assert row.reason == reason and (row.answer is not None and row.answer.totalResults == 3) == (reason is None)


def test_publish_time_with_line_break_is_unreadable(spark):
    row = spark.createDataFrame([("2024-03-01T00:00:00Z\n", "2024-03-01T00:00:00Z")], "a string, b string")
    assert [x is None for x in row.select(parse_published("a"), parse_published("b")).first()] == [True, False]


def test_absurd_total_respects_the_cap(spark, scratch):
    requests = spark.sql("SELECT 'b1' batch_id, 't' topic, 'en' language, 5 max_pages, 0L min_rows, timestamp'2024-03-01' requested_at")
    pages = pages_df(spark, [page_row("b1", "t", "en", 1, '{"totalResults": 999999999999, "articles": []}')])
    assert run_gated_load(spark, pages, requests, f"{scratch}/run").count() == 0
