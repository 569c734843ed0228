"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint keeps, bit by bit, what over half of a document's shingle
hashes have.  Distinct fingerprints are indexed by a vantage-point tree: a
node splits them by their Hamming distance to one fingerprint.  The upper
levels, fitted on a sample, deal all fingerprints to cells; by the triangle
inequality a fingerprint close to a boundary may have partners beyond it and
visits both sides.  Inside a cell the tree goes on until few are left to
compare.  Links are joined to groups across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestage.llm.storage import broadcast_if_small, written
from wirestage.llm.words import pieces

HASH_SEED = 42
LEAF = 128
# Levels of the tree that deals fingerprints to cells: it has the same few nodes for any corpus.
DEPTH = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the words of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle_words else map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint``, as signed longs, of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def fit_tree(sample: np.ndarray, depth: int) -> tuple | None:
    """Nested (vantage point, radius, inner tree, outer tree); None is a cell."""
    if depth == 0 or len(sample) < 2:
        return None
    away = distances(sample, sample[0])
    radius = int(np.median(away))
    inner = away <= radius
    return sample[0], radius, fit_tree(sample[inner][1:], depth - 1), fit_tree(sample[~inner], depth - 1)


def deal(tree: tuple | None, prints: np.ndarray, home: np.ndarray, bits: int, cell: int = 1) -> Iterator[tuple]:
    """Cells that each fingerprint belongs to (``home``) or has to visit."""
    if not len(prints):
        return
    if tree is None:
        yield cell, prints, home
        return
    point, radius, inner, outer = tree
    away = distances(prints, point).astype(np.int64)
    near, far = away <= radius + bits, away > radius - bits
    yield from deal(inner, prints[near], home[near] & (away[near] <= radius), bits, 2 * cell)
    yield from deal(outer, prints[far], home[far] & (away[far] > radius), bits, 2 * cell + 1)


def close_pairs(prints: np.ndarray, own: np.ndarray, asked: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of an ``own`` and an ``asked`` index whose fingerprints differ by few bits.

    Goes down a vantage-point tree with all questions at once.  Where no
    vantage point splits a dense cluster, fingerprints within the distance
    meet at a common value that each reaches by flipping half of the bits.
    """
    if not len(own) or not len(asked):
        return
    if len(own) <= LEAF:
        for part in range(0, len(asked), 1 << 15):
            some = asked[part : part + (1 << 15)]
            a, b = np.nonzero(np.bitwise_count(prints[own][:, None] ^ prints[some][None, :]) <= bits)
            yield own[a], some[b]
        return
    point = prints[own[len(own) // 2]]
    away, away_asked = distances(prints[own], point).astype(np.int64), distances(prints[asked], point).astype(np.int64)
    radius = int(np.median(away))
    inner, near, far = away <= radius, away_asked <= radius + bits, away_asked > radius - bits
    if bits == 2 and near.sum() + far.sum() > 1.8 * len(asked):
        yield from flipped_pairs(prints, np.union1d(own, asked))
    elif inner.all():
        for part in range(0, len(own), LEAF):
            yield from close_pairs(prints, own[part : part + LEAF], asked, bits)
    else:
        yield from close_pairs(prints, own[inner], asked[near], bits)
        yield from close_pairs(prints, own[~inner], asked[far], bits)


def flipped_pairs(prints: np.ndarray, some: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Chains that link all fingerprints which differ by two bits or fewer."""
    masks = np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])
    values = (prints[some][:, None] ^ masks[None, :]).ravel()
    owners = np.repeat(some, len(masks))
    order = np.argsort(values)
    same = values[order][1:] == values[order][:-1]
    yield owners[order][1:][same], owners[order][:-1][same]


def lowest_linked(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the lowest index that links lead to."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def link_fingerprints(prints: DataFrame, max_bits: int = 2, cell_size: int = 50_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all close pairs of distinct ``fingerprint`` rows.

    Each cell gives every linked fingerprint one link, to the lowest of its
    group there, so dense groups don't grow into all their pairs.  The tree
    is fitted on a sample of 32 fingerprints a cell, at least 4,096; all are
    indexed and searched.  For two bits, cells that hold over four times
    ``cell_size`` are linked by ``flipped_links`` across the cluster.
    """
    count = prints.count()
    depth = min(DEPTH, max(0, -(-count // cell_size) - 1).bit_length())
    by_hash = prints.orderBy(F.xxhash64("fingerprint")).limit(max(4096, 32 << depth))
    sample = np.array([r.fingerprint for r in by_hash.select("fingerprint").collect()], np.int64).view(np.uint64)
    tree = fit_tree(sample, depth)

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for cell, some, home in deal(tree, values, np.ones(len(values), bool), max_bits):
                yield pa.RecordBatch.from_pydict({"cell": np.full(len(some), cell), "fingerprint": some.view(np.int64), "home": home})

    def in_cell(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        order = np.argsort(values.view(np.int64))
        values, home = values[order], table.column("home").to_numpy()[order]
        everyone = np.arange(len(values))
        pairs = [p for p in close_pairs(values, everyone[home], everyone, max_bits)]
        a, b = (np.concatenate([p[i] for p in pairs] or [everyone[:0]]) for i in (0, 1))
        lowest = lowest_linked(len(values), a, b)
        linked = lowest != everyone
        return pa.table({"a": values.view(np.int64)[linked], "b": values.view(np.int64)[lowest[linked]]})

    cells = prints.select("fingerprint").mapInArrow(to_cells, "cell long, fingerprint long, home boolean")
    if max_bits != 2 or depth == 0:
        return cells.groupBy("cell").applyInArrow(in_cell, "a long, b long")
    cells = written(cells, "fingerprint-cells")
    crowded = [r.cell for r in cells.groupBy("cell").count().where(F.col("count") > 4 * cell_size).collect()]
    links = cells.where(~F.col("cell").isin(crowded)).groupBy("cell").applyInArrow(in_cell, "a long, b long")
    return links.union(flipped_links(cells.where(F.col("cell").isin(crowded)))) if crowded else links


def flipped_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints which differ by two bits or fewer.

    Two such fingerprints meet at a value that each reaches by flipping one
    bit or none.  At most 65 fingerprints can meet at a value.
    """
    masks = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64).tolist()
    reached = F.explode(F.array(*(F.col("fingerprint").bitwiseXOR(F.lit(mask).cast("long")) for mask in masks)))
    met = prints.select("fingerprint").distinct().select("fingerprint", reached.alias("value")).groupBy("value")
    return met.agg(F.array_sort(F.collect_list("fingerprint")).alias("near")).selectExpr("explode(slice(near, 2, 64)) AS a", "near[0] AS b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the lowest node it is linked to, ``component``, for every end of a link.

    Large-star and small-star steps in turn: each node's neighbours are
    linked to the lowest of them, first the higher ones, then the lower ones,
    until nothing changes.  The number of rounds grows with the logarithm of
    the longest path.  Only links of the last round are kept, in the shared
    folder.
    """

    def star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
        lowest = nodes.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        return edges.join(lowest, "a")

    links = written(links.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component").unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.union(links.select("b", "a"))
        large = star(both, both).where("b > a").selectExpr("b AS a", "low AS b").where("a != b").distinct()
        large = written(large, "links")
        small = star(large, large).selectExpr("inline(array(struct(b AS a, low AS b), struct(a, low AS b)))")
        links = written(small.where("a != b").distinct(), "links")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``component`` and ``component_id`` of every document.

    Documents belong together if fingerprints that differ by ``max_bits`` or
    fewer lead from one to the other; ``component`` is the lowest
    fingerprint of such a group and ``component_id`` its lowest ``doc_id``.  Null and empty texts have fingerprint 0 and
    are linked like any other.  Rows that repeat a ``doc_id`` stay.  An empty
    table gives an empty result.
    """
    hashed = written(fingerprint_documents(documents, shingle_words), "fingerprints")
    prints = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    labelled = written(prints.join(components, "fingerprint", "left"), "fingerprint-components")
    lowest = written(labelled.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("lowest_id")), "lowest-ids")
    groups = labelled.join(broadcast_if_small(lowest), "component", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), F.coalesce("lowest_id", "first_id").alias("component_id")
    )
    return hashed.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")
