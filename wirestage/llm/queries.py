"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, tables_dir)``, works on whole tables with
production parameters and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestage.llm import alignment, decontamination, language, mixing, near_duplicates, quality, rules, scoring, secret_scan, sharding
from wirestage.llm.storage import broadcast_if_small

KEEP_SCORE = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(divisor: int):
    """Splits documents by a checksum of their id, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in random order over 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shard_records(table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of training."""
    documents = table(spark, tables_dir, "documents")
    prototypes = language.train_prototypes(documents.where(id_remainder(5) != 0))
    found = language.identify_languages(documents, prototypes)
    return found.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def resemblance_to_good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document's wording resembles that of documents labelled as good."""
    documents = table(spark, tables_dir, "documents")
    good = table(spark, tables_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    return scoring.score_documents(documents.select("doc_id", "text").join(broadcast_if_small(good), "doc_id", "left"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document, by kind, with counts and a digest."""
    documents = table(spark, tables_dir, "documents")
    model = secret_scan.train_markov(secret_scan.labelled_samples(documents))

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        kinds = F.array(*map(F.lit, secret_scan.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of training."""
    documents = table(spark, tables_dir, "documents")
    model = quality.train_classifier(documents, table(spark, tables_dir, "labels").where(id_remainder(4) != 2))
    return quality.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (id_remainder(4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return rules.apply_rules(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents")).select(
        "doc_id",
        F.col("words").alias("size"),
        F.col("source_words").alias("source_size"),
        "target",
        (F.col("words") * F.size("shards")).alias("taken"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers stand for each other in every document.

    The tokenizers' files lie in ``tokenizers_dir``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_texts(table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    documents, _ = alignment.score_alignments(aligned.withColumn("groups_sha256", F.when(F.col("a").isNull(), digest)).drop("groups"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
