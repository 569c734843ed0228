"""Physical plan shape of the main jobs: filters reach the scan, the load has
one shuffle, no Python runs on the row path, top-k limits before the shuffle."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from wirestage.operators.topk import top_k_per_group
from wirestage.plans.loading import clean
from wirestage.plans.staging import run_batches, stage
from wirestage.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tree(text: str) -> list[str]:
    """Operator names of the plan tree, root first."""
    head = text.split("\n\n")[0]
    return re.findall(r"([A-Za-z]+) \(\d+\)", head)


def test_clean_pushes_null_filter_to_scan_with_one_shuffle(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    text = plan_text(clean(read_table(spark, tables_dir, "staged_articles")))
    assert "IsNotNull(author)" in text and "IsNotNull(description)" in text
    assert tree(text).count("Exchange") == 1


def test_staging_has_no_python_on_the_row_path(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    st = stage(read_table(spark, tables_dir, "response_pages"), read_table(spark, tables_dir, "news_requests"))
    text = plan_text(st.rows)
    assert "Python" not in text and "ArrowEval" not in text
    assert "from_json" in text


def test_kept_answers_are_not_decoded_or_shuffled_again(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    st = stage(read_table(spark, tables_dir, "response_pages"), read_table(spark, tables_dir, "news_requests"), keep=True)
    for result in (st.rows, st.quarantine, st.counts):
        text = plan_text(result)
        assert "from_json" not in text and "body" not in text


def test_kept_settings_batches_and_counts_are_not_worked_out_again(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    pages, requests = (read_table(spark, tables_dir, t) for t in ("response_pages", "news_requests"))
    once, kept = stage(pages, requests), stage(pages, requests, keep=True)
    for results in zip((once.settings, run_batches(once), once.counts), (kept.settings, run_batches(kept), kept.counts)):
        assert sorted(map(repr, results[0].collect())) == sorted(map(repr, results[1].collect()))
        text = plan_text(results[1])
        assert "Exchange" not in text and "Join" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    df = read_table(spark, tables_dir, "article_warehouse").where(F.col("topic") == "x").select("idrecord")
    text = plan_text(df)
    assert "ReadSchema: struct<idrecord:bigint,topic:string>" in text
    assert "EqualTo(topic,x)" in text


def test_top_k_limits_each_group_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    text = plan_text(top_k_per_group(df, ["g"], [F.col("v").desc()], 5))
    ops = tree(text)
    below_shuffle = ops[ops.index("Exchange") + 1 :]
    assert "WindowGroupLimit" in below_shuffle
