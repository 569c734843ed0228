"""Staging semantics on small landed pages built here."""

from pyspark.sql import functions as F

from tests.pages import article, body, page_row, pages_df, requests_df
from wirestage.operators.landing import latest_landings, latest_settings, page_counts, plan_pages
from wirestage.plans.staging import run_batches, stage


def test_page_plan_examples(spark):
    # totals 0, 1, 100, 101, 200, 201 with a cap of 5 -> 0, 1, 1, 2, 2, 3 pages
    totals = [0, 1, 100, 101, 200, 201]
    pages = pages_df(spark, [page_row("b1", f"t{t}", "en", 1, body(t, [])) for t in totals])
    reqs = requests_df(spark, [("b1", f"t{t}", "en", 5, 10) for t in totals])
    counts = page_counts(latest_landings(pages), latest_settings(reqs))
    got = {r["topic"]: r["n_pages"] for r in counts.collect()}
    assert got == {"t0": 0, "t1": 1, "t100": 1, "t101": 2, "t200": 2, "t201": 3}
    planned = plan_pages(counts).groupBy("topic").agg(F.collect_list("page").alias("p")).collect()
    assert {r["topic"]: sorted(r["p"]) for r in planned} == {"t1": [1], "t100": [1], "t101": [1, 2], "t200": [1, 2], "t201": [1, 2, 3]}


def test_missing_or_unreadable_page_one_plans_nothing(spark):
    pages = pages_df(
        spark,
        [
            page_row("b1", "missing", "en", 2, body(300, [article(1)])),
            page_row("b1", "cut", "en", 1, '{"status":"ok","totalResults":300,"arti'),
            page_row("b1", "cut", "en", 2, body(300, [article(2)])),
        ],
    )
    reqs = requests_df(spark, [("b1", "missing", "en", 3, 0), ("b1", "cut", "en", None, 0)])
    st = stage(pages, reqs)
    counts = {r["topic"]: r["n_pages"] for r in st.counts.collect()}
    assert counts == {"missing": None, "cut": None}
    assert st.rows.count() == 0
    reasons = {(r["topic"], r["page"]): r["reason"] for r in st.quarantine.collect()}
    assert reasons == {("cut", 1): "bad_json"}


def test_latest_landing_wins_and_settings_rerun(spark):
    old = body(150, [article(i) for i in range(100)])
    new = body(150, [article(i) for i in range(100, 200)])
    pages = pages_df(
        spark,
        [
            page_row("b1", "t", "en", 1, old, minutes=0),
            page_row("b1", "t", "en", 1, new, minutes=5),
            page_row("b1", "t", "en", 2, body(150, [article(7), article(7)]), minutes=1),
            page_row("b1", "t", "en", 3, body(150, [article(9)]), minutes=1),
            page_row("b9", "unknown", "en", 1, body(1, [article(3)])),
        ],
    )
    # the rerun of the request has a cap of 1 and wins by its later time
    reqs = requests_df(spark, [("b1", "t", "en", None, 10, 0), ("b1", "t", "en", 1, 10, 9)])
    rows = stage(pages, reqs).rows
    assert rows.count() == 100
    assert rows.where(F.col("url") == "https://news.example/150").count() == 1
    reqs2 = requests_df(spark, [("b1", "t", "en", None, 10)])
    rows2 = stage(pages, reqs2).rows
    # pages 1 and 2 (ceil(150/100) = 2); page 3 lies past the plan; repeats stay
    assert rows2.count() == 102
    assert rows2.where(F.col("url") == "https://news.example/7").count() == 2


def test_every_author_null_page_still_parses(spark):
    pages = pages_df(spark, [page_row("b1", "t", "en", 1, body(2, [article(1, author=None), article(2, author=None)]))])
    rows = stage(pages, requests_df(spark, [("b1", "t", "en", None, 0)])).rows.collect()
    assert len(rows) == 2 and all(r["author"] is None for r in rows)
    assert all(r["source_id"] is None for r in rows)


def test_kept_results_equal_lazy_ones_for_repeats_and_nulls(spark):
    # made-up pages: one landed twice, one is cut off, two lack a run or a topic
    first = page_row("b1", "t", "en", 1, body(2, [article(1), article(2)]))
    others = [("b1", "cut", "en", 1, '{"status":'), (None, "t", "en", 1, body(1, [article(3)])), ("b1", None, "en", 1, None)]
    pages = pages_df(spark, [first, first, *(page_row(*o) for o in others)])
    asked = [("b1", "t", "en", 5, 1), ("b1", "cut", "en", None, 1), (None, "t", "en", 1, 1), ("b1", None, "en", 1, None), ("", "t", "en", 1, 0)]
    reqs = requests_df(spark, asked * 2)
    lazy, kept = (stage(pages, reqs, keep=keep) for keep in (False, True))
    for name in ("settings", "counts", "rows", "quarantine"):
        assert sorted(map(repr, getattr(kept, name).collect())) == sorted(map(repr, getattr(lazy, name).collect()))
    assert {r["batch_id"] for r in run_batches(kept).collect()} == {None, "", "b1"}
    assert run_batches(kept).count() == 3 and kept.rows.count() == 2
