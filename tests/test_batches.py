"""Batches are replaced all at once or not at all, whatever their ids are."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.pages import article, body, page_row, pages_df, requests_df
from wirestage.plans.loading import load_run_history, run_gated_load, upsert_batches
from wirestage.schemas import VERDICT_SCHEMA, WAREHOUSE_COLUMNS
from wirestage.session import shared_root, temporary_tables, workspace
from wirestage.sinks import batches
from wirestage.streaming import jobs

SCHEMA = "batch_id string, n int"


def rows(spark, *found):
    return spark.createDataFrame(list(found), SCHEMA)


def held(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ids_that_look_alike_stay_apart(spark, scratch):
    first = rows(spark, ("", 1), (None, 2), ("007", 3), ("7", 4), ("a/b=c", 5), ("A", 6), ("a", 7))
    batches.write_by_batch(first, f"{scratch}/t", first)
    assert held(batches.read_by_batch(spark, f"{scratch}/t", first.schema)) == held(first)
    batches.write_by_batch(rows(spark, ("", 10)), f"{scratch}/t", rows(spark, ("", 0), ("007", 0), (None, 0)))
    assert held(batches.read_by_batch(spark, f"{scratch}/t", first.schema)) == held(rows(spark, ("", 10), (None, 2), ("7", 4), ("a/b=c", 5), ("A", 6), ("a", 7)))


@pytest.mark.parametrize("step", ["_write_rows", "read_manifest", "_publish"])
def test_stopped_write_changes_nothing(spark, scratch, monkeypatch, step):
    name = batches.batch_table(spark, "t", scratch, rows(spark, ("x", 1)).schema)
    first = rows(spark, ("b1", 1), ("b2", 2))
    batches.replace_batches(first, name, first)

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(batches, step, stop)
        with pytest.raises(OSError):
            batches.replace_batches(rows(spark, ("b1", 5)), name, first)
    assert held(spark.table(name)) == held(first)
    batches.replace_batches(rows(spark, ("b1", 5)), name, first)
    assert held(spark.table(name)) == [("b1", 5)]


def test_writers_at_the_same_time_both_count(spark, scratch, monkeypatch):
    first = rows(spark, ("b1", 1), ("b2", 2))
    batches.write_by_batch(first, f"{scratch}/t", first)
    publish, others = batches._publish, [rows(spark, ("b2", 20))]

    def late(*args):
        if others:
            other = others.pop()
            batches.write_by_batch(other, f"{scratch}/t", other)
        return publish(*args)

    monkeypatch.setattr(batches, "_publish", late)
    mine = rows(spark, ("b1", 10))
    batches.write_by_batch(mine, f"{scratch}/t", mine)
    assert held(batches.read_by_batch(spark, f"{scratch}/t", first.schema)) == [("b1", 10), ("b2", 20)]


def test_load_tried_again_counts_once(spark, scratch, monkeypatch):
    table = batches.load_table(spark, "t", scratch, rows(spark, ("x", 1)).schema)
    load = rows(spark, ("b1", 1), ("b1", 1), (None, 2))

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(batches, "_publish", stop)
        with pytest.raises(OSError):
            batches.append_load(load, table, "monday")
    assert held(spark.table(table)) == []
    for token, times in (("monday", 1), ("monday", 1), ("tuesday", 2), (None, 3), (None, 4)):
        batches.append_load(load, table, token)
        assert held(spark.table(table)) == sorted(held(load) * times, key=str)
    assert spark.table(table).columns == ["batch_id", "n"]


def test_one_batch_reads_only_its_folder(spark, scratch):
    for batch in ("b1", "b2", "b3"):
        batches.write_by_batch(rows(spark, (batch, 1)), f"{scratch}/t", rows(spark, (batch, 1)))
    table = batches.read_by_batch(spark, f"{scratch}/t", rows(spark, ("x", 1)).schema)
    chosen = table.join(rows(spark, ("b2", 0)).select("batch_id"), "batch_id", "left_semi")
    assert "dynamicpruning" in chosen._jdf.queryExecution().toString()
    assert held(chosen) == [("b2", 1)]


@pytest.mark.parametrize("run", ["", "007"])
def test_loads_keep_runs_with_odd_ids(spark, scratch, run):
    pages = pages_df(spark, [page_row(r, "t", "en", 1, body(3, [article(i) for i in range(3)])) for r in (run, "7")])
    requests = requests_df(spark, [(run, "t", "en", None, 1), ("7", "t", "en", None, 9)])
    loaded = run_gated_load(spark, pages, requests, f"{scratch}/out")
    assert [r.batch_id for r in loaded.collect()] == [run] * 3
    verdicts = batches.read_by_batch(spark, f"{scratch}/out/verdicts", VERDICT_SCHEMA)
    assert {(r.batch_id, r.n_rows, r.passed) for r in verdicts.collect()} == {(run, 3, True), ("7", 3, False)}
    pages.write.parquet(f"{scratch}/in/response_pages.parquet")
    requests.write.parquet(f"{scratch}/in/news_requests.parquet")
    old = loaded.limit(1).select(F.lit(5).cast("long").alias("idrecord"), F.lit(None).cast("string").alias("urltoimage"), "*").select(*WAREHOUSE_COLUMNS)
    old = old.union(old.withColumn("batch_id", F.lit(None).cast("string")))
    old.write.parquet(f"{scratch}/in/article_warehouse.parquet")
    history = load_run_history(spark, f"{scratch}/in", root=f"{scratch}/history")
    assert sorted((r.batch_id is None, r.idrecord) for r in history.collect()) == [(False, 6), (False, 7), (False, 8), (True, 5)]
    warehouse = batches.batch_table(spark, "upsert", scratch, old.schema)
    batches.replace_batches(old, warehouse, old)
    upsert_batches(spark, loaded.drop("n_words").limit(2), warehouse)
    assert sorted((r.batch_id is None, r.idrecord) for r in spark.table(warehouse).collect()) == [(False, 6), (False, 7), (True, 5)]


def test_micro_batches_leave_no_tables_behind(spark, scratch):
    landing = f"{scratch}/landing"
    requests = requests_df(spark, [("b1", "t", "en", None, 1)])
    for page in range(1, 5):
        landed = pages_df(spark, [page_row("b1", "t", "en", page, body(400, [article(page)]), minutes=page)])
        landed.coalesce(1).write.mode("append").partitionBy("batch_id").parquet(landing)
    before = set(os.listdir(f"{shared_root(spark)}/wirestage")) if os.path.isdir(f"{shared_root(spark)}/wirestage") else set()
    query, table = jobs.incremental_load(spark, landing, requests, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=1)
    query.awaitTermination()
    assert query.exception() is None and spark.table(table).count() == 4
    assert set(os.listdir(f"{shared_root(spark)}/wirestage")) - before <= {"catalog"}
    assert len(glob.glob(f"{scratch}/out/warehouse/rows/written=*")) <= 2


def test_temporary_tables_go_at_the_end(spark):
    outside = workspace(spark, "kept")
    spark.range(1).write.parquet(outside)
    with temporary_tables(spark):
        inside = workspace(spark, "gone")
        spark.range(1).write.parquet(inside)
    assert os.path.isdir(outside) and not os.path.exists(inside)
