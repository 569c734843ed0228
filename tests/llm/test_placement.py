"""Sharding and mixing."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wirestage.llm import mixing
from wirestage.llm.mixing import draw_documents, mix_sources
from wirestage.llm.sharding import shard_records, shuffle_records


def test_shards_hold_every_row_once(odd_documents):
    rows = shard_records(odd_documents, shards=7, bucket_bytes=4000).collect()
    expected = Counter((r.doc_id, r.text) for r in odd_documents.collect())
    assert Counter((r.doc_id, r.text) for r in rows) == expected
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_sharding_mixes_the_order_and_repeats_by_seed(spark):
    rows = spark.range(1000).withColumnRenamed("id", "doc_id")
    order = [[r.doc_id for r in shard_records(rows, 1, seed).orderBy("slot").collect()] for seed in (1, 1, 2)]
    assert order[0] == order[1] != order[2] and order[0] != sorted(order[0])


def test_every_file_holds_one_bucket(spark):
    rows = spark.range(1000).withColumnRenamed("id", "doc_id")
    shuffled = shuffle_records(rows, bucket_bytes=800)
    assert shuffled.select("bucket").distinct().count() == 20
    assert shuffled.groupBy(F.input_file_name()).agg(F.count_distinct("bucket").alias("n")).where("n > 1").count() == 0


def test_empty_tables(no_documents):
    assert shard_records(no_documents, 3).count() == 0
    assert mix_sources(no_documents).count() == 0


def water_filled(sizes: dict, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by repeated cutting and resharing."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        level = (total - sum(capped.values())) / (sum(weight[s] for s in free) or 1)
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: most * sizes[s] for s in over}


def test_mix_reaches_the_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), "bca"[i % 3 if i % 5 else 0]) for i in range(600)] + [(900 + i, "w " * 20, None) for i in range(50)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(documents, shards=4, blocks_per_shard=8).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mixed:
        assert r.words == len(r.text.split()) and len(r.shards) <= 2
        sizes[r.source] += r.words
        taken[r.source] += r.words * len(r.shards)
        targets[r.source] = r.target
    expected = water_filled(sizes)
    for source, target in targets.items():
        assert abs(target - expected[source]) < 1e-6 * expected[source]
        assert abs(taken[source] - target) <= 30
    blocks = Counter(s for r in mixed for s in r.shards)
    assert set(blocks) == set(range(4))


def test_mix_of_odd_rows(odd_documents):
    mixed = mix_sources(odd_documents, shards=3)
    assert mixed.count() == odd_documents.count()
    drawn = draw_documents(mixed, odd_documents.columns, shards=3)
    assert drawn.columns == odd_documents.columns
    assert drawn.count() == mixed.agg(F.sum(F.size("shards"))).first()[0]


def test_large_mix_shards_take_several_tasks(spark):
    documents = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', 10) AS text", "'a' AS source")
    mixed = mix_sources(documents, shards=2)
    drawn = draw_documents(mixed, documents.columns, shards=2, task_words=5000)
    tasks = drawn.groupBy(F.spark_partition_id().alias("task"), "doc_id").count().collect()
    shards_of = {r.doc_id: set(r.shards) for r in mixed.collect()}
    assert sum(r["count"] for r in tasks) == 3000
    per_task = Counter()
    for r in tasks:
        assert r.task // 3 in shards_of[r.doc_id]
        per_task[r.task] += r["count"]
    assert set(per_task) == set(range(6)) and max(per_task.values()) < 700


def test_blocks_hold_few_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_DOCUMENTS", 20)
    documents = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 7)) AS text", "IF(id % 3 = 0, 'a', 'b') AS source")
    rows = mix_sources(documents, shards=2, blocks_per_shard=1).collect()
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source] += r.words * len(r.shards)
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 7 for s in targets)


def test_rows_that_repeat_an_id_are_drawn_together(spark):
    documents = spark.range(900).selectExpr("id div 3 AS doc_id", "repeat('w ', int(1 + id % 5)) AS text", "IF(id < 600, 'a', 'b') AS source")
    drawn = {}
    for r in mix_sources(documents, shards=2).collect():
        drawn.setdefault((r.source, r.doc_id), set()).add(tuple(r.shards))
    assert all(len(shards) == 1 for shards in drawn.values())
