"""Preparing a text corpus for training, stage by stage.

Documents of poor quality go, one document of each group of near duplicates
stays, documents with benchmark passages go, sources are mixed to target
weights, and the mix is dealt into shards in random order.  Each stage takes
``(spark, docs, sf_dir)``, with ``docs`` being what the stage before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestage.llm import decontamination, mixing, near_duplicates, quality, sharding
from wirestage.llm.queries import KEEP_SCORE, table
from wirestage.llm.storage import broadcast_if_small, written, written_alone


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, accepts.

    Texts too short to tell are judged like any other.
    """
    model = quality.train_classifier(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= KEEP_SCORE).drop("quality_score")


def join_found(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join documents with those found, by ``found_id`` and ``found_hash``, a hash of the text.

    Only both together tell rows apart, as ids may be null or repeated.  The
    whole document is in the column ``row``, where no name can clash.
    """
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return keyed.join(broadcast_if_small(found), F.expr("doc_id <=> found_id AND text_hash = found_hash"), how)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the lowest id, if any has one."""

    def surplus() -> DataFrame:
        groups = written(near_duplicates.near_duplicate_groups(docs, shingle_words=3, max_bits=2), "near-duplicate-groups")
        row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
        firsts = groups.groupBy("component").agg(F.min(row).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
        grouped = groups.join(broadcast_if_small(written(firsts, "first-documents")), "component")
        found = grouped.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
        return found.agg(F.max(row.eqNullSafe(F.col("first"))).alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1").drop("n")

    found = written_alone(spark, "surplus-documents", surplus)
    single = join_found(docs, found, "left_anti").select("row.*")
    repeated = found.where("stays")
    if repeated.isEmpty():
        return single
    return single.union(join_found(docs, repeated, "inner").dropDuplicates(["found_id", "found_hash"]).select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""

    def contaminated() -> DataFrame:
        passages = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark")).where(decontamination.contaminated())
        return passages.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).distinct()

    found = written_alone(spark, "contaminated-documents", contaminated)
    return join_found(docs, found, "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of its source draws it."""
    return mixing.draw_documents(mixing.deal_documents(docs), ["row"]).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard`` and ``slot``, in random order."""
    return sharding.shard_records(docs, shards=40)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again.

    Only the last result stays: what a stage wrote on the way goes when it
    ends, and its result when the next stage is written.
    """

    def result(stages: list) -> DataFrame:
        if not stages:
            return table(spark, sf_dir, "documents")
        *before, (name, stage) = stages
        return written_alone(spark, name.replace(" ", "-"), lambda: stage(spark, result(before), sf_dir))

    return result(STAGES)
