"""Grouping spelling variants of the words of a corpus.

Words are arranged in a trie by how often they use each group of letters: the
first level is the count of the first group, the next level that of the
second, and so on.  One inserted, deleted or replaced character changes these
counts by a surplus of one, a deficit of one, or one each.  A depth-first
search that spends such a budget therefore meets every word at an edit
distance of one; the words of the leaves it reaches are compared letter by
letter.

The upper levels deal the words to cells, which are searched on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestage.llm.storage import broadcast_if_small, written

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Groups that words use about equally often; all other characters are the last group.
LETTER_GROUPS = ("e", "ai", "rn", "st", "ol", "dumy", "cghpx", "bfjkqvwz")
# A word uses a group 0, 1 or 2 times in most cases, so a level splits cells by about this much.
FAN_OUT = 2.5
# Words of a cell that one task holds, and words that it compares them with.
CELL_WORDS = 100_000


def count_words(documents: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts, for words that are long and frequent enough.

    A word is a run of letters up to U+00FF of which only A-Z are lower-cased.
    Null texts have no words.
    """
    found = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    words = documents.select(F.explode(F.filter(found, lambda w: F.length(w) >= least_length)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """The code points of several words, one after another, and how often each word uses each group."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        groups = np.full(256, len(LETTER_GROUPS))
        for number, letters in enumerate(LETTER_GROUPS):
            groups[list(letters.encode())] = number
        levels = len(LETTER_GROUPS) + 1
        cells = np.repeat(np.arange(len(words)), self.sizes) * levels + groups[np.minimum(self.codes, 255)]
        self.counts = np.bincount(cells, minlength=len(words) * levels).reshape(-1, levels)


def search(stored: np.ndarray, asked: np.ndarray, own: np.ndarray, asks: np.ndarray, surplus: np.ndarray, deficit: np.ndarray, level: int) -> Iterator[tuple]:
    """Leaves of the trie of ``stored`` counts that each row of ``asked`` reaches, from ``level`` down.

    ``own`` and ``asks`` number the rows that are still in play.  Yields the
    stored rows of a leaf and the asking rows that get there.
    """
    if not len(asks):
        return
    if level == stored.shape[1]:
        yield own, asks
        return
    have, want = stored[own, level], asked[asks, level]
    for count in np.unique(have):
        more = count - want
        fits = (more == 0) | ((more == 1) & (surplus > 0)) | ((more == -1) & (deficit > 0))
        left = surplus[fits] - (more[fits] == 1), deficit[fits] - (more[fits] == -1)
        yield from search(stored, asked, own[have == count], asks[fits], *left, level + 1)


def one_edit_apart(words: Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` become words ``b`` by one inserted, deleted or replaced character.

    So they do if what they share at both ends leaves at most one character
    of the longer word; equal words share all of it twice.
    """
    shorter, longer = np.minimum(words.sizes[a], words.sizes[b]), np.maximum(words.sizes[a], words.sizes[b])
    shared = np.zeros(len(a), np.int64)
    last = words.starts + words.sizes - 1
    for firsts, step in ((words.starts, 1), (last, -1)):
        going, at = np.flatnonzero(shorter > 0), 0
        while len(going):
            going = going[words.codes[firsts[a[going]] + at] == words.codes[firsts[b[going]] + at]]
            shared[going] += 1
            at += step
            going = going[shorter[going] > abs(at)]
    return (longer - shorter <= 1) & (shared >= longer - 1) & (shared < 2 * longer)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and the ``near_n`` of ``near`` for all pairs of distinct words one edit apart, both ways round.

    A cell with many words is dealt to several tasks, by blocks of its own
    words and of those that ask, so none holds more than ``CELL_WORDS`` of each.
    """
    count = words.count()
    depth = min(len(LETTER_GROUPS), int(np.ceil(np.log(max(1, 20 * count / CELL_WORDS)) / np.log(FAN_OUT))))
    kinds = "cell string, word string, n long, own boolean"

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.eye(depth, dtype=np.int64)
        moves = [np.zeros(depth, np.int64), *steps, *-steps, *(a - b for a in steps for b in steps if (a != b).any())]
        for batch in batches:
            counts = Letters(batch.column("word").to_pylist()).counts[:, :depth]
            for move in moves:
                there = counts + move
                real = (there >= 0).all(axis=1)
                cells = pa.array([",".join(map(str, c)) for c in there[real].tolist()], pa.string())
                chosen = batch.filter(pa.array(real))
                yield pa.RecordBatch.from_arrays([cells, chosen.column("word"), chosen.column("n"), pa.array(np.full(len(cells), not move.any()))], ["cell", "word", "n", "own"])

    def compare(group: pa.Table) -> pa.Table:
        texts = group.column("word").to_pylist()
        letters = Letters(texts)
        own = group.column("own").to_numpy()
        inside, asking = np.flatnonzero(own), np.flatnonzero(~own)
        once = np.ones(len(asking), np.int64)
        found = [inside[:0]], [inside[:0]]
        for leaf, asks in search(letters.counts, letters.counts, inside, asking, once, once, 0):
            for some in np.array_split(asks, 1 + len(leaf) * len(asks) // 2_000_000):
                a, b = np.repeat(some, len(leaf)), np.tile(leaf, len(some))
                fits = one_edit_apart(letters, a, b)
                found[0].append(a[fits])
                found[1].append(b[fits])
        a, b = (pa.array(np.concatenate(f)) for f in found)
        return pa.table({"word": group.column("word").take(a), "near": group.column("word").take(b), "near_n": group.column("n").take(b)})

    visits = written(words.select("word", "n").mapInArrow(visit, kinds), "word-visits")
    sizes = visits.groupBy("cell").agg(F.count_if("own").alias("owners"), F.count("*").alias("askers")).where("owners > 0")
    sizes = written(sizes.selectExpr("cell", f"ceil(owners / {CELL_WORDS}) AS blocks", f"ceil(askers / {CELL_WORDS}) AS parts"), "cell-sizes")
    placed = visits.join(broadcast_if_small(sizes), "cell").withColumns({
        "block": F.pmod(F.xxhash64("word"), "blocks"),
        "part": F.pmod(F.xxhash64("word", F.lit(1)), "parts"),
    })
    # A cell's own word is stored with every part of the askers, and asks in every block.
    stored = placed.where("own").selectExpr("cell", "block", "explode(sequence(0, parts - 1)) AS part", "word", "n", "true AS own")
    asking = placed.selectExpr("cell", "explode(sequence(0, blocks - 1)) AS block", "part", "word", "n", "false AS own")
    return stored.union(asking).groupBy("cell", "block", "part").applyInArrow(compare, "word string, near string, near_n long")


def group_spellings(documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The words of all texts with the more usual spelling each is a variant of.

    ``form`` is the most frequent of the ``n_near`` words one edit away (of
    equally frequent ones the first in code-point order), if it is at least
    ``times`` as frequent; ``form_n`` is its count.  ``root`` is where a chain
    of forms ends, the word itself if it has none.  An empty table, or one
    with null or empty texts only, gives no rows.
    """
    words = written(count_words(documents, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = F.col("n_near").isNotNull() & (-F.col("best.less") >= times * F.col("n"))
    linked = written(
        words.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n")
        ),
        "word-forms",
    )
    # Counts grow along a chain, so it ends; each round doubles the steps taken.
    roots = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = written(roots, "word-roots")
        further = broadcast_if_small(roots).select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            break
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
    return linked.join(broadcast_if_small(roots), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
