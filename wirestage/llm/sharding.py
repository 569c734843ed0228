"""Random sharding of a table by a two-pass external shuffle.

The first pass scatters records by a seeded hash into buckets that fit in
memory.  The second pass loads one bucket at a time, shuffles it with
Fisher-Yates and writes it.  The written buckets, one after another, are a
random order of the whole table, which is cut into shards of equal length.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirestage.llm.storage import broadcast_if_small, written

ROW_BYTES = 16


def record_bytes(records: DataFrame):
    """Bytes of a record's text and binary columns plus a fixed part."""
    wide = [f.name for f in records.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    return sum((F.coalesce(F.octet_length(records[c]), F.lit(0)) for c in wide), F.lit(ROW_BYTES)).cast("long")


def memory_bucket(spark: SparkSession) -> int:
    """Bytes of a bucket: a 128th of an executor's heap for each core, from 16 to 256 MB."""
    conf = spark.sparkContext.getConf()
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", conf.get("spark.executor.memory", "1g").lower()).groups()
    heap = int(number) << {"k": 10, "": 20, "m": 20, "g": 30, "t": 40}[unit]
    return min(max(heap // int(conf.get("spark.executor.cores", "1")) // 128, 16 << 20), 256 << 20)


def shuffle_records(records: DataFrame, seed: int = 0, bucket_bytes: int | None = None) -> DataFrame:
    """Shuffle ``records`` into written buckets: ``bucket``, ``place``, ``record``.

    The bucket is a hash of the seed and the record's number in the scan, not
    of its content, so repeated rows spread as evenly as distinct ones.
    ``records`` should be a scan of stored files, whose rows keep their order
    when a task runs again.  Each task holds one bucket, whose size is
    ``bucket_bytes`` give or take a few records; a single longer record makes
    its bucket that much larger.  By default the size follows the executors'
    memory; name it to get the same order from the same seed on any cluster.
    """
    bucket_bytes = bucket_bytes or memory_bucket(records.sparkSession)
    total = records.agg(F.sum(record_bytes(records))).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    scattered = (
        records.select(F.struct(*records.columns).alias("record"), F.monotonically_increasing_id().alias("number"))
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "number"), F.lit(buckets)).cast("int"))
        .repartitionById(buckets, F.col("bucket"))
        .sortWithinPartitions("bucket", "number")
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    )
    return written(shuffled, "shuffled-records")


def shard_records(records: DataFrame, shards: int, seed: int = 0, bucket_bytes: int | None = None) -> DataFrame:
    """Deal all rows at random into ``shards`` shards whose row counts differ by one at most.

    Returns the rows with ``shard`` (from 0) and ``slot`` (the row's place in
    its shard, from 0 without gaps); columns of these names in the input are
    replaced.  Null values, empty texts and repeated rows are records like
    any other; an empty table gives an empty result.
    """
    shuffled = shuffle_records(records, seed, bucket_bytes)
    counts = written(shuffled.groupBy("bucket").agg(F.count("*").alias("rows")), "bucket-counts")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    offsets = counts.selectExpr("bucket", "sum(rows) OVER (ORDER BY bucket) - rows AS offset")
    row = F.col("offset") + F.col("place")
    shard = F.expr(f"(offset + place) * {shards} div {max(total, 1)}")
    first_row = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    placed = shuffled.join(broadcast_if_small(offsets), "bucket").withColumn("shard", shard).withColumn("slot", row - first_row)
    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*(F.col("record")[c].alias(c) for c in kept), F.col("shard").cast("int").alias("shard"), "slot")
