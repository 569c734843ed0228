"""Mixing documents of several sources to target weights.

Every source gets a target number of words.  Its documents are dealt into
blocks at random; whole blocks are drawn until the target is reached, and
the last block gives only documents that still fit.  A splitting tree then
divides the drawn blocks among output shards: each node halves its shards
and draws, from the multivariate hypergeometric distribution, how many of
each source's blocks go to the left half.  So every shard holds a random mix
while the number of blocks of each source stays exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestage.llm.storage import broadcast_if_small, written

WORD = r"[^\x20\x09-\x0D]+"
# Enough documents in a block to fill what is left of a target closely.
BLOCK_DOCUMENTS = 64
# The most documents in a block, as the last one drawn is gone through in one array.
MOST_DOCUMENTS = 100_000


def word_count(text):
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_words``.

    The sources, by code point with null last, take ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds
    ``max_repeats`` times its source; what is cut off goes to the others by
    weight.  In the order of limit over weight, the sources at their limit
    come first, so running sums give the level that the others share.
    """
    everything = Window.partitionBy()
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1)
    before = F.coalesce(F.sum("limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_words").over(everything) * F.lit(float(share)) - before) / still
    return (
        sizes.withColumn("rank", F.row_number().over(by_source))
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_words") * F.lit(float(max_repeats)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .drop("rank", "weight", "limit", "level")
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide each source's ``blocks`` among shards: ``source``, ``quota`` array by shard.

    One row per source is held in an array for each node of the tree.
    Selection sampling draws exactly: going through a node's blocks, each is
    taken with the chance that fills the left half.
    """
    draw = f"""
        aggregate(blocks,
            struct(cast(floor(total * left / width) AS bigint) AS need, total AS rest, cast(array() AS array<bigint>) AS taken),
            (s, n) -> element_at(transform(
                array(aggregate(IF(n = 0, array(), sequence(1L, n)), struct(s.need AS need, s.rest AS rest),
                    (t, i) -> struct(
                        t.need - IF((xxhash64({seed}L, first, width, t.rest) & 4503599627370495L) / 4503599627370496D * t.rest < t.need, 1L, 0L) AS need,
                        t.rest - 1L AS rest))),
                t -> struct(t.need AS need, t.rest AS rest, concat(s.taken, array(s.need - t.need)) AS taken)), 1)
        ).taken"""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "blocks"))).alias("all")).selectExpr(
        "all.source AS sources", "all.blocks AS blocks", "0 AS first", f"{shards} AS width"
    )
    for _ in range((shards - 1).bit_length()):
        nodes = (
            nodes.withColumn("left", F.expr("(width + 1) div 2"))
            .withColumn("total", F.expr("aggregate(blocks, 0L, (s, n) -> s + n)"))
            .withColumn("taken", F.expr(draw))
            .selectExpr(
                "sources",
                """inline(filter(array(
                    struct(taken AS blocks, first AS first, cast(left AS int) AS width),
                    struct(zip_with(blocks, taken, (n, t) -> n - t) AS blocks, cast(first + left AS int) AS first, cast(width - left AS int) AS width)
                ), x -> x.width > 0))""",
            )
        )
    leaves = nodes.selectExpr("first", "inline(arrays_zip(sources, blocks))").toDF("shard", "source", "blocks")
    return leaves.groupBy("source").agg(F.expr("transform(sort_array(collect_list(struct(shard, blocks))), x -> x.blocks)").alias("quota"))


def deal_documents(
    documents: DataFrame,
    weights: tuple = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    shards: int = 16,
    blocks_per_shard: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document enters the mix, and where.

    Takes documents with ``doc_id``, ``text`` and ``source``.  Returns all of
    them, whole in the column ``row``, with ``doc_id``, ``source``, ``words``, ``source_words``, the source's ``target`` and
    ``shards``: one output shard for each time the document is drawn, empty
    if it is not.  The same input and seed give the same mix.

    A null source is a source of its own.  Documents without words count
    nothing towards a target.  Rows that repeat a ``doc_id`` within a source
    are drawn together.  An empty table gives an empty result.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), F.lit("block"), "doc_id"), F.col("blocks"))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "doc_id")
    measured = written(documents.select("doc_id", "source", word_count("text").alias("words")), "document-words")
    sizes = written(measured.groupBy("source").agg(F.sum("words").alias("source_words"), F.count("*").alias("documents")), "source-words")
    total = sizes.agg(F.sum("source_words")).first()[0] or 0
    block_words = max(1.0, total / (shards * blocks_per_shard))
    targets = source_targets(sizes, weights, share, max_repeats)
    plans = written(
        targets.selectExpr(
            "source AS owner",
            "source_words",
            "target",
            f"greatest(1L, least(cast(round(source_words / {block_words}D) AS bigint), documents div {BLOCK_DOCUMENTS}), documents div {MOST_DOCUMENTS}) AS blocks",
            "cast(coalesce(floor(target / nullif(source_words, 0)), 0) AS int) AS passes",
        ).withColumn("rest", F.expr("target - passes * source_words")),
        "source-plans",
    )

    owned = F.col("source").eqNullSafe(F.col("owner"))
    placed = measured.join(broadcast_if_small(plans), owned).withColumn("block", block)
    running = Window.partitionBy("owner").orderBy("block")
    filled = written(
        placed.groupBy("owner", "block", "passes", "rest")
        .agg(F.sum("words").alias("block_words"))
        .withColumn("before", F.sum("block_words").over(running) - F.col("block_words"))
        .selectExpr("owner", "block", "passes", "rest - before AS room", "block_words"),
        "blocks",
    )
    last = filled.where("room > 0 AND room < block_words").selectExpr("owner AS last_owner", "block AS last_block", "room")
    # First fit in random order: `stop` is the first document that doesn't
    # fit any more, `later` are those after it that still do.
    chosen = (
        placed.join(broadcast_if_small(last), F.col("owner").eqNullSafe(F.col("last_owner")) & (F.col("block") == F.col("last_block")))
        .groupBy("last_owner", "last_block", "room", order.alias("at"))
        .agg(F.sum("words").alias("words"))
        .groupBy("last_owner", "last_block", "room")
        .agg(F.sort_array(F.collect_list(F.struct("at", "words"))).alias("documents"))
        .selectExpr(
            "last_owner",
            "last_block",
            """aggregate(documents,
                struct(room AS room, cast(NULL AS bigint) AS stop, cast(array() AS array<bigint>) AS later),
                (s, d) -> struct(
                    IF(d.words <= s.room, s.room - d.words, s.room) AS room,
                    IF(d.words <= s.room, s.stop, coalesce(s.stop, d.at)) AS stop,
                    IF(d.words <= s.room AND s.stop IS NOT NULL, concat(s.later, array(d.at)), s.later) AS later)) AS part""",
        )
    )
    drawn = filled.join(
        chosen, F.col("owner").eqNullSafe(F.col("last_owner")) & (F.col("block") == F.col("last_block")), "left"
    ).selectExpr("owner", "block", "part", "passes + IF(room > 0, 1, 0) AS times")
    drawn = written(drawn, "drawn-blocks")

    # The drawn blocks of a source, in random order, fill its quotas shard by shard.
    quotas = split_quotas(drawn.groupBy(F.col("owner").alias("source")).agg(F.sum("times").alias("blocks")), shards, seed)
    at_random = Window.partitionBy("owner").orderBy(F.xxhash64(F.lit(seed), F.lit("draw"), "block", "time"), "block", "time")
    dealt = (
        drawn.where("times > 0")
        .selectExpr("owner", "block", "part", "explode(sequence(1, times)) AS time")
        .withColumn("place", F.row_number().over(at_random))
        .join(quotas, F.col("owner").eqNullSafe(F.col("source")))
        .withColumn(
            "shard",
            F.expr("aggregate(quota, struct(0L AS filled, 0 AS shard), (s, n) -> struct(s.filled + n AS filled, s.shard + IF(s.filled + n < place, 1, 0) AS shard)).shard"),
        )
        .groupBy("owner", "block")
        .agg(F.first("part").alias("part"), F.expr("transform(sort_array(collect_list(struct(time, shard))), x -> x.shard)").alias("block_shards"))
        .withColumnsRenamed({"owner": "block_owner", "block": "drawn_block"})
    )
    dealt = broadcast_if_small(written(dealt, "dealt-blocks"))

    row = documents.select(F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("words"))
    in_part = F.expr("part IS NULL OR part.stop IS NULL") | (order < F.col("part.stop")) | F.array_contains("part.later", order)
    shards_of = F.when(in_part, F.col("block_shards")).otherwise(F.expr("slice(block_shards, 1, size(block_shards) - 1)"))
    return (
        row.join(broadcast_if_small(plans), owned)
        .withColumn("block", block)
        .join(dealt, F.col("source").eqNullSafe(F.col("block_owner")) & (F.col("block") == F.col("drawn_block")), "left")
        .select("row", "doc_id", "source", "words", "source_words", "target", F.coalesce(shards_of, F.expr("cast(array() AS array<int>)")).alias("shards"))
    )


def mix_sources(documents: DataFrame, **settings) -> DataFrame:
    """``deal_documents`` with the documents' own columns beside the new ones.

    Input columns called ``words``, ``source_words``, ``target`` or ``shards``
    are replaced.
    """
    new = ["words", "source_words", "target", "shards"]
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c.lower() not in new]
    return deal_documents(documents, **settings).select(*kept, *new)


def draw_documents(mixed: DataFrame, columns: list[str], shards: int = 16, seed: int = 0, task_words: int = 4_000_000) -> DataFrame:
    """The mix itself: ``columns`` of a document once for each time it is drawn.

    Rows of a shard lie together, in random order.  A shard of more than
    ``task_words`` words is dealt at random to several tasks in a row, so
    that tasks stay the same size however large the mix is.
    """
    words = mixed.select("source", "target").distinct().agg(F.sum("target")).first()[0] or 0
    tasks = max(1, math.ceil(words / (shards * task_words)))
    at_random = F.xxhash64(F.lit(seed), "doc_id", "copy")
    return (
        mixed.select(F.struct(*columns).alias("row"), "doc_id", F.posexplode("shards").alias("copy", "mix_shard"))
        .repartitionById(shards * tasks, (F.col("mix_shard") * tasks + F.pmod(at_random, F.lit(tasks))).cast("int"))
        .sortWithinPartitions("mix_shard", at_random)
        .select("row.*")
    )
