"""Operators against brute-force versions on small rows built here."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from wirestage.operators.cleaning import dedup_rows, drop_columns, drop_incomplete
from wirestage.operators.contracts import assign_record_ids, check_primary_key, check_widths
from wirestage.operators.gate import staged_counts, volume_alerts, volume_gate
from wirestage.operators.topk import top_k_per_group

SCHEMA = "k string, a string, d string, n int"


def test_dedup_is_exact_and_idempotent(spark):
    rows = [("x", "A", "d", 1), ("x", "A", "d", 1), ("x", "a", "d", 1), ("x", None, None, None), ("x", None, None, None), ("x", "A ", "d", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    once = dedup_rows(df)
    assert Counter(once.collect()) == Counter(set(rows))
    assert Counter(dedup_rows(once).collect()) == Counter(once.collect())


def test_drop_incomplete_keeps_empty_strings(spark):
    rows = [("1", "", "", 1), ("2", None, "d", 1), ("3", "a", None, 1), ("4", "a", "d", None)]
    kept = drop_incomplete(spark.createDataFrame(rows, SCHEMA), ("a", "d"))
    assert sorted(r["k"] for r in kept.collect()) == ["1", "4"]


def test_drop_columns_ignores_case_and_unknown(spark):
    df = spark.createDataFrame([(1, "u", "s")], "id int, urltoimage string, source_name string")
    assert drop_columns(df, "URLTOIMAGE", "Source").columns == ["id", "source_name"]


def test_gate_strictly_greater_and_null_threshold(spark):
    settings = spark.createDataFrame(
        [("b", "t1", "en", 150), ("b", "t2", "en", 151), ("b", "t3", "en", None), ("b", "t4", "en", 0)],
        "batch_id string, topic string, language string, min_rows bigint",
    )
    staged = spark.createDataFrame(
        [("b", "t1", "en")] * 151 + [("b", "t2", "en")] * 151 + [("b", "t3", "en")] * 5 + [("x", "t9", "en")],
        "batch_id string, topic string, language string",
    )
    verdicts = {r["topic"]: (r["n_rows"], r["passed"]) for r in volume_gate(staged_counts(staged), settings).collect()}
    assert verdicts == {"t1": (151, True), "t2": (151, False), "t3": (5, False), "t4": (0, False)}
    alerts = volume_alerts(volume_gate(staged_counts(staged), settings), "2024-07-01 00:00:00").collect()
    messages = {r["topic"]: r["message"] for r in alerts}
    assert set(messages) == {"t2", "t3", "t4"}
    assert "151" in messages["t2"] and "unset" in messages["t3"] and "2024-07-01 00:00:00" in messages["t4"]


def test_record_ids_gap_free_in_order_with_heavy_repeats(spark):
    # a third of the rows are one repeated row
    base = [(f"k{i % 7}", None if i % 5 == 0 else f"a{i}", "d", i) for i in range(60)]
    rows = base + [("k1", "a1", "d", 1)] * 30
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = assign_record_ids(df, ["k", "a", "n"], start=11).collect()
    ids = sorted(r["idrecord"] for r in out)
    assert ids == list(range(11, 11 + len(rows)))
    ordered = sorted(out, key=lambda r: r["idrecord"])
    keys = [(r["k"], r["a"] is not None, r["a"] or "", r["n"]) for r in ordered]
    assert keys == sorted(keys)
    second = assign_record_ids(df, ["k", "a", "n"], start=11 + len(rows)).agg(F.min("idrecord")).first()[0]
    assert second == 11 + len(rows)


def test_rows_are_counted_once_to_be_numbered(spark, monkeypatch):
    df = spark.createDataFrame([("x", None, "d", 1)] * 2 + [(None, None, None, None)] * 2 + [("", "a", "d", 2)], SCHEMA)
    checkpoint, read = type(df).checkpoint, []

    def watched(rows, **how):
        leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
        read.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))
        return checkpoint(rows, **how)

    monkeypatch.setattr(type(df), "checkpoint", watched)
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    out = sorted(assign_record_ids(df, ["k"]).collect())
    assert [(r["idrecord"], r["k"]) for r in out] == [(1, None), (2, None), (3, ""), (4, "x"), (5, "x")]
    # Each branch reads the kept counts, which are gone afterwards.
    assert set(read) == {"InMemoryRelation"}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held


def test_check_widths_chars_and_bytes(spark):
    df = spark.createDataFrame([(1, "éé", "ab"), (2, "abc", None), (3, "ab", "abc")], "idrecord long, author string, topic string")
    widths = {"author": 2, "topic": 2, "missing": 1}
    chars = {(r["idrecord"], r["column_name"], r["value_length"]) for r in check_widths(df, widths, "chars").collect()}
    assert chars == {(2, "author", 3), (3, "topic", 3)}
    octets = {(r["idrecord"], r["column_name"], r["value_length"]) for r in check_widths(df, widths, "bytes").collect()}
    assert octets == {(1, "author", 4), (2, "author", 3), (3, "topic", 3)}


def test_check_primary_key(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "url string, v int")
    got = {(r["url"], r["n_rows"]) for r in check_primary_key(df, ["url"]).collect()}
    assert got == {("a", 2), (None, 2)}


def test_top_k_matches_brute_force(spark):
    rows = [("hot", f"t{i % 40}", i % 13) for i in range(400)] + [("cold", "x", 1), ("cold", "y", 1)]
    df = spark.createDataFrame(rows, "g string, term string, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("term").asc(), F.col("n").asc()], 3).collect()
    brute = {}
    for g in {"hot", "cold"}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        brute[g] = [(r[1], r[2]) for r in ranked]
    mine = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        mine.setdefault(r["g"], []).append((r["term"], r["n"]))
    assert mine == brute


def test_copies_of_one_row_are_numbered_by_several_tasks(spark):
    rows = spark.range(1_000_000).select(F.lit("same").alias("title")).union(spark.sql("SELECT 'other'"))
    numbered = assign_record_ids(rows, ["title"], start=5)
    ids = numbered.agg(F.min("idrecord"), F.max("idrecord"), F.countDistinct("idrecord")).first()
    assert tuple(ids) == (5, 1_000_005, 1_000_001)
    assert numbered.where("title = 'other'").first()["idrecord"] == 5
    assert numbered.select(F.spark_partition_id()).distinct().count() > 1
