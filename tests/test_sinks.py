"""Table writers: round trips on small tables built here."""

import datetime as dt
import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wirestage.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from wirestage.sinks import batches, tables as sinks

UTC = dt.timezone.utc


def staging_rows(spark, batch, n, start=0):
    rows = [
        (batch, "t", "en", f"a{i}", f"c {i}", "d", dt.datetime(2024, 1, 1, tzinfo=UTC), f"T{i}", f"u{i}", "S", None,
         dt.datetime(2024, 7, 1, tzinfo=UTC))
        for i in range(start, start + n)
    ]
    return spark.createDataFrame(rows, STAGING_SCHEMA)


def test_append_overwrite_clear_keep_the_definition(spark):
    name = sinks.create_table(staging_rows(spark, "b1", 3), sinks.table_name("t"))
    shuffled = staging_rows(spark, "b2", 2).select(*reversed(STAGING_COLUMNS))
    sinks.append_table(shuffled, name)
    assert spark.table(name).count() == 5
    assert spark.table(name).where(F.col("batch_id") == "b2").count() == 2
    sinks.append_table(staging_rows(spark, "b2", 2), name)
    assert spark.table(name).count() == 7
    schema = spark.table(name).schema
    sinks.overwrite_table(staging_rows(spark, "b3", 1), name)
    assert [r["batch_id"] for r in spark.table(name).collect()] == ["b3"]
    assert spark.table(name).schema == schema
    sinks.clear_table(spark, name)
    sinks.clear_table(spark, name)
    assert spark.table(name).count() == 0 and spark.table(name).schema == schema


def test_refresh_reports_count(spark):
    name = sinks.create_table(staging_rows(spark, "b1", 3), sinks.table_name("t"))
    assert sinks.refresh_table(staging_rows(spark, "b9", 4), name) == 4
    assert {r["batch_id"] for r in spark.table(name).collect()} == {"b9"}


def test_replace_batches_rerun_and_emptied_batch(spark, scratch):
    name = batches.batch_table(spark, "t", scratch, STAGING_SCHEMA)
    run = spark.createDataFrame([("b1",), ("b2",)], "batch_id string")
    first = staging_rows(spark, "b1", 3).unionByName(staging_rows(spark, "b2", 2))
    batches.replace_batches(first, name, run)
    batches.replace_batches(first, name, run)
    assert spark.table(name).count() == 5
    # rerun of b1 only: b1 now has no rows and is emptied, b2 stays
    batches.replace_batches(staging_rows(spark, "b1", 0), name, run.where("batch_id = 'b1'"))
    assert {r["batch_id"]: r["n"] for r in spark.table(name).groupBy("batch_id").agg(F.count("*").alias("n")).collect()} == {"b2": 2}


def test_rows_are_grouped_by_batch_before_the_write(spark, scratch):
    name = batches.batch_table(spark, "t", scratch, STAGING_SCHEMA)
    rows = staging_rows(spark, "b", 400).withColumn("batch_id", F.concat(F.lit("b"), F.substring("title", -1, 1))).repartition(8)
    batches.replace_batches(rows, name, rows)
    held = [set(spark.read.parquet(f).select("batch_id").toPandas()["batch_id"]) for f in glob.glob(f"{scratch}/t/rows/written=*/*.parquet")]
    assert spark.table(name).count() == 400 and sum(map(len, held)) == 10
    assert set(spark.table(name).columns) == set(STAGING_COLUMNS)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_other_writers_settings_do_not_matter(spark, session_mode):
    key = "spark.sql.sources.partitionOverwriteMode"
    name = sinks.create_table(staging_rows(spark, "b1", 3).union(staging_rows(spark, "b2", 2)), sinks.table_name("t"), partition_by=["batch_id"])
    spark.conf.set(key, session_mode)
    try:
        sinks.replace_partitions(staging_rows(spark, "b2", 1), name)
        assert sorted(r["batch_id"] for r in spark.table(name).collect()) == ["b1", "b1", "b1", "b2"]
        sinks.overwrite_table(staging_rows(spark, "b2", 1), name)
        assert [r["batch_id"] for r in spark.table(name).collect()] == ["b2"]
        assert spark.conf.get(key) == session_mode
    finally:
        spark.conf.unset(key)


def test_typed_table_rejects_long_values(spark):
    schema = spark.createDataFrame([("x", "y")], "author string, other string").schema
    name = sinks.create_typed_table(spark, schema, sinks.table_name("typed"), {"author": 3, "missing": 9})
    sinks.append_table(spark.createDataFrame([("éé", "long text")], "author string, other string"), name)
    assert spark.table(name).count() == 1
    with pytest.raises(Exception):
        sinks.append_table(spark.createDataFrame([("abcd", "x")], "author string, other string"), name)


def test_write_clustered_layout(spark):
    rows = [
        (i, f"S{i % 3}" if i % 10 else None, dt.datetime(2024, 1, 1 + (i * 7) % 28, tzinfo=UTC) if i % 9 else None)
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "idrecord long, source_name string, publishedat timestamp")
    name = sinks.write_clustered(df, sinks.table_name("clustered"), buckets=4, rows_per_file=40)
    assert sorted(r["idrecord"] for r in spark.table(name).collect()) == list(range(300))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    files = glob.glob(os.path.join(location.replace("file:", ""), "*.parquet"))
    assert 300 / 40 / 2 < len(files) <= 300 / 40 + 4, "the number of files follows the rows"
    bucket_of = {}
    for f in files:
        bucket = int(re.search(r"_(\d{5})\.c\d{3}", os.path.basename(f)).group(1))
        table = pq.read_table(f).to_pandas()
        times = [t for t in table["publishedat"].tolist()]
        keyed = [(0, None) if t is None or str(t) == "NaT" else (1, t) for t in times]
        assert keyed == sorted(keyed), "rows of a file are ascending by publish time"
        for s in set(table["source_name"].tolist()):
            bucket_of.setdefault(s, set()).add(bucket)
    assert all(len(b) == 1 for b in bucket_of.values())
