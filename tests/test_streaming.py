"""Streaming jobs: landing files arrive in steps; after draining, the tables
equal the batch jobs, and restarts from the checkpoint add nothing."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tests.pages import article, body, page_row, pages_df, requests_df
from wirestage.plans.loading import clean, run_gated_load
from wirestage.plans.staging import read_staging, stage
from wirestage.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from wirestage.streaming import jobs


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def first_wave(spark):
    return pages_df(
        spark,
        [
            page_row("b1", "t", "en", 2, body(150, [article(i) for i in range(100, 150)]), minutes=1),
            page_row("b2", "u", "en", 1, body(5, [article(i, author=None if i == 0 else "A") for i in range(5)])),
        ],
    )


def second_wave(spark):
    return pages_df(
        spark,
        [
            # page 1 of b1 lands late and releases page 2
            page_row("b1", "t", "en", 1, body(150, [article(i) for i in range(100)]), minutes=3),
            # a later landing of b2's page 1 replaces the earlier one
            page_row("b2", "u", "en", 1, body(3, [article(i) for i in range(20, 23)]), minutes=9),
        ],
    )


def requests(spark):
    return requests_df(spark, [("b1", "t", "en", None, 120), ("b2", "u", "en", 5, 2), ("b2", "v", "en", 1, 0)])


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_staging_equals_batch_and_survives_restart(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    reqs = requests(spark)
    first_wave(spark).write.mode("append").partitionBy("batch_id").parquet(landing)
    query, table = jobs.stream_staging(spark, landing, reqs, f"{scratch}/out", ckpt)
    drain(query)
    assert read_staging(spark, table).where(F.col("batch_id") == "b1").count() == 0
    second_wave(spark).write.mode("append").partitionBy("batch_id").parquet(landing)
    query, _ = jobs.stream_staging(spark, landing, reqs, f"{scratch}/out", ckpt, staging_table=table)
    drain(query)
    all_pages = first_wave(spark).unionByName(second_wave(spark))
    expected = stage(all_pages, reqs).rows
    assert bag(read_staging(spark, table)) == bag(expected)
    query, _ = jobs.stream_staging(spark, landing, reqs, f"{scratch}/out", ckpt, staging_table=table)
    drain(query)
    assert bag(read_staging(spark, table)) == bag(expected)


def test_incremental_load_equals_gated_load(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    reqs = requests(spark)
    first_wave(spark).write.mode("append").partitionBy("batch_id").parquet(landing)
    query, table = jobs.incremental_load(spark, landing, reqs, f"{scratch}/out", ckpt)
    drain(query)
    second_wave(spark).write.mode("append").partitionBy("batch_id").parquet(landing)
    for _ in range(2):
        query, _ = jobs.incremental_load(spark, landing, reqs, f"{scratch}/out", ckpt, warehouse_table=table)
        drain(query)
    all_pages = first_wave(spark).unionByName(second_wave(spark))
    expected = run_gated_load(spark, all_pages, reqs, f"{scratch}/batch")
    got = spark.table(table).select(*expected.columns)
    assert bag(got) == bag(expected)
    assert got.count() > 0


def test_stream_gate_verdicts_turn_to_pass(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    reqs = requests(spark)
    first_wave(spark).write.mode("append").partitionBy("batch_id").parquet(landing)
    query, path = jobs.stream_gate_verdicts(spark, landing, reqs, f"{scratch}/out", ckpt)
    drain(query)
    before = {r["topic"]: r["passed"] for r in jobs.read_verdicts(spark, path).collect()}
    second_wave(spark).write.mode("append").partitionBy("batch_id").parquet(landing)
    query, _ = jobs.stream_gate_verdicts(spark, landing, reqs, f"{scratch}/out", ckpt)
    drain(query)
    after = {r["topic"]: (r["n_rows"], r["passed"]) for r in jobs.read_verdicts(spark, path).collect()}
    assert before["t"] is False
    assert after == {"t": (150, True), "u": (3, True), "v": (0, False)}


def test_stream_distinct_rows_once(spark, scratch):
    staged_dir, ckpt, out = f"{scratch}/staged", f"{scratch}/ckpt", f"{scratch}/distinct"
    rows = clean(spark.createDataFrame([], STAGING_SCHEMA), enrich=False)
    base = [("b", "t", "en", "a", "c", "d", None, "T", "u", "S", None, None)]
    part1 = spark.createDataFrame(base * 3 + [("b", "t", "en", None, "c", "d", None, "T", "u", "S", None, None)], STAGING_SCHEMA)
    part2 = spark.createDataFrame(base + [("b", "t", "en", "a", "c", "d", None, "T2", "u", "S", None, None)], STAGING_SCHEMA)
    part1.write.mode("append").parquet(staged_dir)
    drain(jobs.stream_distinct_articles(spark, staged_dir, out, ckpt))
    part2.write.mode("append").parquet(staged_dir)
    drain(jobs.stream_distinct_articles(spark, staged_dir, out, ckpt))
    drain(jobs.stream_distinct_articles(spark, staged_dir, out, ckpt))
    got = spark.read.schema(STAGING_SCHEMA).parquet(out).select(*STAGING_COLUMNS)
    assert rows.count() == 0
    assert bag(got) == bag(part1.unionByName(part2).distinct())


def test_page_status_windows_count_late_landings(spark, scratch):
    landing, ckpt, out = f"{scratch}/landing", f"{scratch}/ckpt", f"{scratch}/windows"
    first = pages_df(spark, [page_row("b1", "t", "en", 1, body(3, []), minutes=120)])
    late = pages_df(spark, [page_row("b1", "t", "en", 2, None, minutes=0, status=None, error="timeout"),
                            page_row("b1", "t", "en", 1, body(3, []), minutes=121)])
    first.write.mode("append").partitionBy("batch_id").parquet(landing)
    drain(jobs.stream_page_status_windows(spark, landing, out, ckpt))
    late.write.mode("append").partitionBy("batch_id").parquet(landing)
    drain(jobs.stream_page_status_windows(spark, landing, out, ckpt))
    got = {(str(r["window_start"]), r["response_class"]): r["n_pages"] for r in spark.read.parquet(out).collect()}
    assert got == {("2024-03-01 04:00:00", "single_page"): 2, ("2024-03-01 02:00:00", "error"): 1}


def test_only_folders_of_touched_runs_are_read(spark, scratch):
    pages = pages_df(spark, [page_row(f"b{i}", "t", "en", 1, body(1, [article(i)])) for i in range(6)])
    pages.write.partitionBy("batch_id").parquet(f"{scratch}/landing")
    spark.createDataFrame([("b0",), ("b5",)], "batch_id string").write.parquet(f"{scratch}/runs")
    landed = spark.read.schema(pages.schema).parquet(f"{scratch}/landing")
    chosen = jobs.of_runs(landed, spark.read.parquet(f"{scratch}/runs"))
    assert "dynamicpruning" in chosen._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.batch_id for r in chosen.collect()) == ["b0", "b5"]


def test_state_of_distinct_rows_does_not_grow_with_texts(spark, scratch):
    """Made-up rows that differ in one value, or only in where a value stands."""
    texts = [("a", "b"), ("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("ab", None), ("1:a", "b"), ("a", "1:b")]
    sizes = []
    for times in (1, 2000):
        long = [("b1", "t", "en", (a or "") * times if a is not None else None, b, *[None] * 7) for a, b in texts]
        folder = f"{scratch}/{times}"
        rows = spark.createDataFrame(long, STAGING_SCHEMA)
        rows.write.parquet(f"{folder}/in")
        query = jobs.stream_distinct_articles(spark, f"{folder}/in", f"{folder}/out", f"{folder}/ckpt")
        drain(query)
        assert bag(spark.read.schema(STAGING_SCHEMA).parquet(f"{folder}/out")) == bag(rows.distinct())
        sizes.append(sum(p.stat().st_size for p in Path(f"{folder}/ckpt/state").rglob("*.delta")))
    assert sizes[1] < 1.2 * sizes[0]
