"""Scoring documents by the cross-entropy difference of two language models.

One bigram model is trained on target documents, one on all others.  Both use
the same vocabulary, smoothing and amount of text (the background's counts
are scaled to the target's), so a difference in loss per word comes from the
wording alone: the lower it is, the more a document resembles the target.  A document that a
model was trained on is scored without its own words and pairs in that model;
otherwise it would resemble its own side whatever it says.

Every word and word pair counts, however rare, so the models grow with the
corpus and no machine holds them whole.  Documents are packed into blocks.  A
block sends its distinct words and pairs, as sorted 64-bit keys, to groups by
range of keys; a group adds up the counts of all blocks and answers each with
the totals of its keys, in their order.  A frequent pair is one key a block,
so it weighs no more than a rare one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestage.llm.quality import NOT_SPACE
from wirestage.llm.storage import written
from wirestage.llm.words import pieces, split_words

BLOCK_BYTES = 4 << 20
# Blocks whose keys would fill one group; there are LEAST_GROUPS at least.
GROUP_BLOCKS = 8
LEAST_GROUPS = 1024
# Odd, so that pairs of different words keep different keys in either order.
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C13)
# Weight of the word's own frequency, in occurrences of the word before it.
BACK_OFF = 5.0


class Grams(NamedTuple):
    """Words and word pairs of several texts.

    ``words`` numbers each word, ``pairs`` the pair it ends, for those that
    ``follows`` says have a word before them.  ``keys`` holds the keys of all
    numbered words, then of all numbered pairs; ``order`` sorts them.
    """

    firsts: np.ndarray
    words: np.ndarray
    follows: np.ndarray
    pairs: np.ndarray
    vocabulary: int
    keys: np.ndarray
    order: np.ndarray


def find_grams(texts: pa.Array) -> Grams:
    """Word keys are even and pair keys odd."""
    found = split_words(texts, NOT_SPACE)
    terms = found.values.dictionary_encode()
    words = terms.indices.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms.dictionary.to_pylist()), np.uint64, len(terms.dictionary))
    follows = np.ones(len(words), bool)
    follows[found.firsts[:-1][np.diff(found.firsts) > 0]] = False
    ends = np.flatnonzero(follows)
    pair_keys, pairs = np.unique(hashes[words[ends - 1]] * PAIR_FACTOR + hashes[words[ends]] | np.uint64(1), return_inverse=True)
    keys = np.concatenate([hashes & ~np.uint64(1), pair_keys])
    return Grams(found.firsts, words, follows, pairs, len(hashes), keys, np.argsort(keys))


def repeats(texts: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each item how often its text has its number."""
    _, which, counts = np.unique(texts * (int(numbers.max(initial=0)) + 1) + numbers, return_inverse=True, return_counts=True)
    return counts[which]


def to_planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: the high bytes of small numbers become runs of zeros, which shuffles compress."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_planes(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts or [np.zeros(0, kind)])


def unpack(block: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def in_blocks(documents: DataFrame) -> DataFrame:
    """Written rows of many documents each: ``block`` and the compressed ``doc_id``, ``text`` and ``target`` columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", BLOCK_BYTES):
            packed = pa.BufferOutputStream()
            with pa.ipc.new_stream(packed, piece.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(piece)
            block = int.from_bytes(os.urandom(8)) >> 1
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "documents": pa.array([packed.getvalue().to_pybytes()], pa.binary())})

    return written(documents.select("doc_id", "text", "target").mapInArrow(pack, "block long, documents binary"), "text-blocks")


def train_models(documents: DataFrame) -> DataFrame:
    """Blocks of ``text`` to train both models on; ``target`` tells which one a document trains.

    A null ``target`` counts as background.
    """
    return in_blocks(documents.withColumn("target", F.coalesce("target", F.lit(False))))


def count_grams(blocks: DataFrame) -> DataFrame:
    """Written totals over all blocks, for the keys of each block that ``asks``.

    Documents whose ``target`` is null are not counted.  A row has the
    ``target`` and ``background`` totals of one ``part`` of the block's sorted
    keys.  Rows without a block have the ``sizes`` of a group: words of the
    target, of the background, and different ones.
    """
    bits = (max(LEAST_GROUPS, blocks.count() // GROUP_BLOCKS) - 1).bit_length()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, asks, packed in zip(*(batch.column(c) for c in ("block", "asks", "documents"))):
                documents = unpack(packed)
                grams = find_grams(documents.column("text"))
                kind = np.array([2 if t is None else int(not t) for t in documents.column("target").to_pylist()], np.int8)
                kinds = np.repeat(kind, np.diff(grams.firsts))
                counts = []
                for k in range(2):
                    of_words = np.bincount(grams.words[kinds == k], minlength=grams.vocabulary)
                    of_pairs = np.bincount(grams.pairs[kinds[grams.follows] == k], minlength=len(grams.keys) - grams.vocabulary)
                    counts.append(np.concatenate([of_words, of_pairs])[grams.order].astype(np.int32))
                keys = grams.keys[grams.order]
                parts, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
                steps = np.diff(keys, prepend=keys[:1])
                steps[starts] = keys[starts]
                cut = [[to_planes(x) for x in np.split(values, starts[1:]) if len(x)] for values in (steps, *counts)]
                yield pa.RecordBatch.from_pydict({
                    "part": parts.astype(np.int64), "block": np.full(len(parts), block.as_py()), "asks": np.full(len(parts), asks.as_py()),
                    "keys": pa.array(cut[0], pa.binary()), "target": pa.array(cut[1], pa.binary()), "background": pa.array(cut[2], pa.binary()),
                })
        pa.default_memory_pool().release_unused()

    def add_up(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(from_planes(k.as_py(), np.uint64)) for k in group.column("keys")]
        ends = np.cumsum([len(k) for k in keys])
        different, place = np.unique(joined(keys, np.uint64), return_inverse=True)
        counts = (joined([from_planes(x.as_py(), np.int32) for x in group.column(c)], np.int32) for c in ("target", "background"))
        totals = [np.bincount(place, c, len(different)).astype(np.int64) for c in counts]
        is_word = (different & np.uint64(1) == 0) & (totals[0] + totals[1] > 0)
        sizes = [int(totals[0][is_word].sum()), int(totals[1][is_word].sum()), int(is_word.sum())]
        asks = np.flatnonzero(group.column("asks").to_numpy())
        answers = [[to_planes(t[place[ends[i - 1] if i else 0 : ends[i]]]) for i in asks] for t in totals]
        return pa.table({
            "block": pa.array([*group.column("block").take(pa.array(asks)).to_pylist(), None], pa.int64()),
            "part": pa.array([group.column("part")[0].as_py()] * (len(asks) + 1), pa.int64()),
            "target": pa.array([*answers[0], None], pa.binary()),
            "background": pa.array([*answers[1], None], pa.binary()),
            "sizes": pa.array([None] * len(asks) + [sizes], pa.list_(pa.int64())),
        })

    asked = blocks.select("block", "asks", "documents").mapInArrow(ask, "part long, block long, asks boolean, keys binary, target binary, background binary")
    return written(asked.groupBy("part").applyInArrow(add_up, "block long, part long, target binary, background binary, sizes array<long>"), "gram-counts")


def score_documents(documents: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, both mean losses per word and their ``difference``.

    Without ``models``, these are trained on the documents themselves, by
    their ``target``, and each is scored by what all others have.  Losses are in nats.  Texts without words, null ones
    too, have no losses: these columns are null.
    """
    if models is None:
        blocks = train_models(documents)
        counts = count_grams(blocks.withColumn("asks", F.lit(True)))
    else:
        blocks = in_blocks(documents.withColumn("target", F.lit(None).cast("boolean")))
        counts = count_grams(blocks.withColumn("asks", F.lit(True)).union(models.withColumn("asks", F.lit(False))))
    sums = counts.where("block IS NULL").agg(*(F.sum(F.col("sizes")[i]) for i in range(3))).first()
    ours, others, vocabulary = (n or 0 for n in sums)
    scales = (1.0, ours / others if ours and others else 1.0)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        packed = unpack(block.column("documents")[0])
        grams = find_grams(packed.column("text"))
        answers = answers.sort_by("part")
        count = np.diff(grams.firsts)
        ends = np.flatnonzero(grams.follows)
        texts = np.repeat(np.arange(len(count)), count)
        own_words, own_pairs = repeats(texts, grams.words), repeats(texts[ends], grams.pairs)
        trained = [None if t is None else int(not t) for t in packed.column("target").to_pylist()]
        losses = []
        for model, (name, scale, size) in enumerate(zip(("target", "background"), scales, (ours, others))):
            seen = np.empty(len(grams.keys), np.int64)
            seen[grams.order] = joined([from_planes(x.as_py(), np.int64) for x in answers.column(name)], np.int64)
            mine = np.array([t == model for t in trained], np.int64)
            of_words = (seen[grams.words] - own_words * mine[texts]) * scale
            of_pairs = (seen[grams.vocabulary :][grams.pairs] - own_pairs * mine[texts[ends]]) * scale
            # One more word stands for all that no document has.
            chances = (of_words + 1) / ((size - count * mine) * scale + vocabulary + 1)[texts]
            loss = -np.log(chances)
            loss[ends] -= np.log(BACK_OFF / (of_words + BACK_OFF))[ends - 1]
            loss[ends] -= np.log1p(of_pairs / (BACK_OFF * chances[ends]))
            losses.append(np.diff(np.append(0, np.cumsum(loss))[grams.firsts]) / np.maximum(count, 1))
        columns = [pa.array(values, pa.float64(), mask=count == 0) for values in (*losses, losses[0] - losses[1])]
        return pa.table([packed.column("doc_id"), pa.array(count.astype(np.int64)), *columns], ["doc_id", "n_words", "target_loss", "background_loss", "difference"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    answers = counts.where("block IS NOT NULL").select("block", "part", "target", "background")
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(score, f"doc_id {kind}, n_words long, target_loss double, background_loss double, difference double")
    )
