"""Finding benchmark passages in documents with a positional inverted index.

The index is a table of segments, each a run of documents with the positions
of all their words, term by term.  A search looks up the terms of a test
passage, starts from the postings of its rarest term and keeps those places
where the other terms, rarest first, stand at their own offset.  With some
slack in the offsets the same search finds passages that were edited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wirestage.llm.storage import written
from wirestage.llm.words import pieces, split_words

# ASCII letters and digits, and all bytes of other characters.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)
# Free positions between two documents, so that no passage spans them.
GAP = 64
SEGMENT_BYTES = 1 << 20
# Segments that a task writes or reads at once.
SEGMENTS_AT_ONCE = 8

SEGMENT = "segment long, doc_ids array<{id}>, text_hashes array<long>, firsts array<int>, terms array<binary>, bounds array<int>, positions array<int>"
HIT = "segment long, row int, doc_id {id}, text_hash long, n_words int, spans array<struct<start:int,end:int>>, items array<{item}>, near_items array<{item}>"


def index_documents(documents: DataFrame) -> DataFrame:
    """Write the positional index of ``doc_id`` and ``text`` as a table of segments.

    ``positions`` holds each term's places in ascending order, cut by
    ``bounds``; ``firsts`` says where each document begins.  It can be
    searched any number of times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for piece in pieces(batches, "text", SEGMENT_BYTES):
            words = split_words(piece.column("text"), WORD_BYTES)
            terms = words.values.dictionary_encode()
            ids = terms.indices.to_numpy(zero_copy_only=False)
            counts = np.diff(words.firsts)
            positions = np.arange(len(ids)) + np.repeat(np.arange(len(counts)) * GAP, counts)
            order = np.argsort(ids, kind="stable")
            bounds = np.append(0, np.cumsum(np.bincount(ids, minlength=len(terms.dictionary))))
            firsts = words.firsts + np.arange(len(words.firsts)) * GAP
            row = [[segment], piece.column("doc_id"), piece.column("text_hash"), firsts, terms.dictionary.cast(pa.binary()), bounds, positions[order]]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
            lists = [
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, t) if isinstance(x, np.ndarray) else x)
                for x, t in zip(row[1:], types[1:])
            ]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int64()), *lists], [part.split()[0] for part in SEGMENT.split(", ")])
            segment += 1

    schema = SEGMENT.format(id=documents.schema["doc_id"].dataType.simpleString())
    return written(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(run, schema), "word-index", SEGMENTS_AT_ONCE)


class Passages:
    """Windows of consecutive words from test items, as rows of term numbers."""

    def __init__(self, item_ids: list, texts: list, window: int):
        words = split_words(pa.array(texts, pa.string()), WORD_BYTES)
        terms = words.values.dictionary_encode()
        ids = terms.indices.to_numpy(zero_copy_only=False)
        self.terms = terms.dictionary.cast(pa.binary())
        self.item_ids = pa.array(item_ids, None if item_ids else pa.int64())
        self.items, rows, self.lengths = [], [], []
        for item, (first, end) in enumerate(pairwise(words.firsts)):
            length = min(window, end - first)
            for start in range(first, end - length + 1) if length else ():
                rows.append(np.pad(ids[start : start + length], (0, window - length), constant_values=-1))
                self.items.append(item)
                self.lengths.append(length)
        self.rows = np.array(rows, np.int64).reshape(-1, window)
        self.items, self.lengths = np.array(self.items, np.int64), np.array(self.lengths, np.int64)

    def find(self, terms: pa.Array, bounds: np.ndarray, positions: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Window numbers and the positions at which they start in a segment."""
        known = pc.index_in(self.terms, value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        used = self.rows >= 0
        rows = np.where(used, known[self.rows], -1)
        whole = np.flatnonzero(((rows >= 0) == used).all(axis=1))
        rows = rows[whole]
        frequency = np.where(rows >= 0, np.diff(bounds)[rows], np.iinfo(np.int64).max)
        by_rarity = np.argsort(frequency, axis=1, kind="stable")
        keys = np.repeat(np.arange(len(terms)) << 32, np.diff(bounds)) + positions

        each = np.arange(len(rows))
        rarest = rows[each, by_rarity[:, 0]] if len(rows) else each
        counts = np.diff(bounds)[rarest]
        window = np.repeat(each, counts)
        posting = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[rarest], counts)
        start = positions[posting] - (by_rarity[window, 0] if len(rows) else 0)
        for rank in range(1, self.rows.shape[1]):
            offset = by_rarity[window, rank]
            term = rows[window, offset]
            at = np.searchsorted(keys, (term << 32) + np.maximum(start + offset - slack, 0))
            found = keys[np.minimum(at, len(keys) - 1)] if len(keys) else at
            fits = (term < 0) | ((at < len(keys)) & (found <= (term << 32) + start + offset + slack))
            window, start = window[fits], start[fits]
        return whole[window], start


def search_index(index: DataFrame, passages: Passages, slack: int = 3) -> DataFrame:
    """One row per indexed document with the passages found in it.

    ``spans`` are word ranges covered by exact matches, joined where they
    touch; ``items`` are the test items with an exact match.  ``near_items``
    are those with a window of which every word stands within ``slack``
    words of its place.
    """
    shared = index.sparkSession.sparkContext.broadcast(passages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for k in range(batch.num_rows):
                segment, doc_ids, hashes, firsts, terms, bounds, positions = (c[k] for c in batch.columns)
                firsts, bounds, positions = (x.values.to_numpy(zero_copy_only=False).astype(np.int64) for x in (firsts, bounds, positions))
                count = len(firsts) - 1
                exact, start = wanted.find(terms.values, bounds, positions, 0)
                near, near_start = wanted.find(terms.values, bounds, positions, slack)
                cover = np.zeros(firsts[-1] + GAP + 1, np.int32)
                np.add.at(cover, start, 1)
                np.add.at(cover, start + wanted.lengths[exact], -1)
                edges = np.diff(np.cumsum(cover) > 0, prepend=False).nonzero()[0]
                begins, ends = edges[::2], edges[1::2]
                row = np.searchsorted(firsts, begins, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(begins - firsts[row], pa.int32()), pa.array(ends - firsts[row], pa.int32())], ["start", "end"]
                )

                def by_document(found: np.ndarray, at: np.ndarray) -> pa.Array:
                    documents = np.clip(np.searchsorted(firsts, at, "right") - 1, 0, count - 1)
                    pairs = np.unique(np.stack([documents, wanted.items[found]]), axis=1)
                    return lists(pairs[0], wanted.item_ids.take(pa.array(pairs[1], pa.int64())))

                def lists(rows: np.ndarray, values: pa.Array) -> pa.Array:
                    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)

                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(count, segment.as_py())),
                        pa.array(np.arange(count), pa.int32()),
                        doc_ids.values,
                        hashes.values,
                        pa.array(np.diff(firsts) - GAP, pa.int32()),
                        lists(row, spans),
                        by_document(exact, start),
                        by_document(near, near_start),
                    ],
                    ["segment", "row", "doc_id", "text_hash", "n_words", "spans", "items", "near_items"],
                )
        pa.default_memory_pool().release_unused()

    item = "string" if pa.types.is_string(passages.item_ids.type) else "long"
    return index.mapInArrow(run, HIT.format(id=index.schema["doc_ids"].dataType.elementType.simpleString(), item=item))


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13, slack: int = 3, block_bytes: int = 8 << 20) -> DataFrame:
    """Search all documents for windows of ``window`` words from ``benchmark`` items.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside a
    match), ``items`` and ``near_items``, one row per document.  Items of
    fewer words are one window; items and documents without words match
    nothing; an item without an id is reported as -1.  Ids may be numbers or
    texts.  Test items are searched in blocks of about ``block_bytes`` of text,
    so the benchmark may have any size.  A task holds about 8 MB of documents,
    and a longer one whole.
    """
    index = index_documents(documents)
    kind = "string" if isinstance(benchmark.schema["item_id"].dataType, StringType) else "long"
    items = benchmark.select(F.coalesce(F.col("item_id").cast(kind), F.lit(-1).cast(kind)).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / block_bytes)
    hits = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = search_index(index, Passages([r.item_id for r in rows], [r.text for r in rows], window), slack)
        hits = found if hits is None else hits.union(found)
    if blocks > 1:
        merged = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")]
        hits = hits.groupBy("segment", "row", "doc_id", "text_hash", "n_words").agg(*merged)
    return hits.select(
        "doc_id",
        "text_hash",
        F.col("n_words").cast("long").alias("n_words"),
        covered_words(F.col("spans")).alias("n_hit"),
        F.array_distinct("items").alias("items"),
        F.array_distinct("near_items").alias("near_items"),
    )


def covered_words(spans: Column) -> Column:
    """Number of words inside at least one of the spans."""
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], state["end"]))
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), (state["words"] + new).alias("words"))

    return F.aggregate(F.sort_array(spans), none, add)["words"]


def contaminated(least_percent: int = 5) -> Column:
    """True for a document of which test passages make up at least this share."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))
