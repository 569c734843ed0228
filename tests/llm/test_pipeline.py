"""Every stage of the corpus pipeline on odd rows, clashing columns, text ids and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wirestage.llm.queries import table

STAGES = dict(corpus_pipeline.STAGES)
# Names that the stages also use for columns of their own.
CLASHING = ["found_id", "found_hash", "stays", "row", "copy", "target", "words", "source_words", "shards", "text_hash", "component", "mix_shard", "record"]


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def with_clashing_columns(documents):
    return documents.select("doc_id", "text", "lang", "source", *(F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING))


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_whole_rows(spark, tables, odd_documents, stage):
    documents = with_clashing_columns(odd_documents)
    result = STAGES[stage](spark, documents, tables)
    assert result.columns[: len(documents.columns)] == documents.columns
    given = Counter(documents.collect())
    rows = Counter(tuple(r)[: len(documents.columns)] for r in result.collect())
    assert set(rows) <= set(map(tuple, given))
    if stage == "sharding":
        assert sum(rows.values()) == sum(given.values()) and result.columns[-2:] == ["shard", "slot"]
    else:
        assert result.columns == documents.columns


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_text_ids_and_empty_tables(spark, tables, odd_documents, no_documents, stage):
    text_ids = odd_documents.withColumn("doc_id", F.concat(F.lit("id-"), "doc_id"))
    assert STAGES[stage](spark, text_ids, tables).schema["doc_id"].dataType.simpleString() == "string"
    assert STAGES[stage](spark, text_ids, tables).where("doc_id NOT LIKE 'id-%'").count() == 0
    assert STAGES[stage](spark, no_documents, tables).count() == 0


def test_good_documents_stay_and_poor_ones_go(spark, tables):
    documents = table(spark, tables, "documents")
    kept = corpus_pipeline.keep_good(spark, documents, tables).select("doc_id", F.lit(1).alias("kept"))
    judged = table(spark, tables, "labels").where("quality IS NOT NULL").join(documents, "doc_id").join(kept, "doc_id", "left")
    assert judged.agg(F.avg((F.coalesce("kept", F.lit(0)) == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_only_contaminated_documents_go(spark, tables):
    item = table(spark, tables, "benchmark").where("size(split(text, ' ')) > 20").orderBy("item_id").first().text
    clean = " ".join(f"clean{i}" for i in range(3000))
    rows = [(1, f"before {item} after"), (2, clean), (None, item), (None, clean), (1, clean), (3, f"{clean} {' '.join(item.split()[:14])}"), (4, None)]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), tables)
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows if item not in (r[1] or ""))


def test_whole_pipeline(spark, tables):
    rows = corpus_pipeline.run(spark, tables)
    documents = table(spark, tables, "documents")
    assert rows.columns == [*documents.columns, "shard", "slot"]
    assert rows.count() > 0 and rows.join(documents, ["doc_id", "text"], "left_anti").count() == 0
    assert rows.groupBy("doc_id").count().where("count > 2").count() == 0
