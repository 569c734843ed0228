"""Jobs without a fixed result, checked against brute-force versions."""

import math
import os

from pyspark.sql import functions as F

from tests.helpers import duck
from wirestage.plans import audits, loading, reports


def test_approx_authors_within_tolerance(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = {r["source_name"]: (r["approx_authors"], r["n_rows"]) for r in reports.approx_distinct_authors_per_source(spark, tables_dir).collect()}
    exact = duck(
        "SELECT source_name, count(DISTINCT author) AS a, count(*) AS n FROM article_warehouse "
        "WHERE source_name IS NOT NULL GROUP BY source_name",
        tables_dir,
    )
    assert len(got) == len(exact)
    for row in exact.itertuples(index=False):
        approx, n = got[row.source_name]
        assert n == row.n
        assert abs(approx - row.a) <= max(1, 0.1 * row.a)


def test_publish_lag_quantiles_rank_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    lags = duck(
        "SELECT lower(trim(topic, ' \t\n\x0b\f\r')) AS topic, "
        "(epoch_us(load_timestamp) - epoch_us(publishedat)) / 3600000000.0 AS lag "
        "FROM article_warehouse WHERE topic IS NOT NULL AND publishedat IS NOT NULL AND load_timestamp IS NOT NULL",
        tables_dir,
    )
    for r in reports.publish_lag_quantiles(spark, tables_dir).collect():
        values = sorted(lags[lags.topic == r["topic"]]["lag"].tolist())
        assert r["n_rows"] == len(values)
        for q, est in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            exact_rank = math.ceil(q * len(values))
            est_rank = sum(1 for v in values if v <= est + 1e-9)
            assert abs(est_rank - exact_rank) <= max(1, 0.01 * len(values))


def test_replace_batch_rows_keeps_other_batches_and_numbers_new_rows(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    out = loading.replace_batch_rows(spark, tables_dir)
    wh = spark.read.parquet(f"{tables_dir}/article_warehouse.parquet")
    staged = spark.read.parquet(f"{tables_dir}/staged_articles.parquet")
    batches = staged.select("batch_id").distinct()
    kept = wh.join(batches, "batch_id", "left_anti")
    new_rows = loading.clean(staged)
    assert out.count() == kept.count() + new_rows.count()
    assert out.select("idrecord").distinct().count() == out.count()
    max_kept = kept.agg(F.max("idrecord")).first()[0]
    fresh = out.join(kept.select("idrecord"), "idrecord", "left_anti")
    assert fresh.count() == new_rows.count()
    assert fresh.agg(F.min("idrecord")).first()[0] > max_kept


def test_volume_alerts_one_per_failed_request(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    alerts = audits.volume_alerts_job(spark, tables_dir).collect()
    failed = duck(audits.VOLUME_GATE_SQL, tables_dir)
    failed = failed[~failed.passed]
    assert len(alerts) == len(failed)
    for a in alerts:
        threshold = "unset" if a["min_rows"] is None else str(a["min_rows"])
        assert threshold in a["message"] and "2024-07-01 00:00:00" in a["message"]


def test_scan_query_runs_callers_select(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    df = reports.scan_query_job(spark, tables_dir, "SELECT count(*) AS n FROM article_warehouse WHERE topic IS NULL")
    want = duck("SELECT count(*) AS n FROM article_warehouse WHERE topic IS NULL", tables_dir)
    assert df.first()["n"] == int(want.n[0])
