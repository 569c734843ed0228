"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a dozen measures, each cut into bins.  The model adds
one table entry per measure and one per pair of measures.  The tables are
learned by boosting: in turn, each measure gets a small tree over its bins
that corrects what the model still gets wrong; then each chosen pair gets
trees that split both of its measures once.  Scoring adds up table entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestage.llm.words import pieces, split_words, text_bytes

NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&<>@^~=+_\\{}[]",
    "bars": b"|",
    "marks": b"!?",
    "stops": b".,;:",
    "lines": b"\n",
}
MEASURES = ["words", "word_length", *CLASSES, "echoes", "variety"]
BINS = 32


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; all are 0 for a text without words."""
    data, bounds = text_bytes(texts)
    words = split_words(texts, NOT_SPACE)
    count = np.diff(words.firsts)
    some = np.maximum(count, 1)
    before = lambda flags: np.append(np.int32(0), np.cumsum(flags, dtype=np.int32))
    columns = [np.log1p(count), np.diff(before(NOT_SPACE[data])[bounds]) / some]
    for members in CLASSES.values():
        member = np.zeros(256, bool)
        member[list(members)] = True
        columns.append(np.diff(before(member[data])[bounds]) / some)
    ids = words.values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(count)), count)
    echo = np.append(False, (ids[1:] == ids[:-1]) & (text[1:] == text[:-1]))[: len(ids)]
    columns.append(np.diff(before(echo)[words.firsts]) / some)
    different = np.bincount(np.unique((text << 32) + ids) >> 32, minlength=len(count))
    columns.append(different / some**0.9)
    return np.stack(columns, axis=1) * (count > 0)[:, None]


class AdditiveModel(NamedTuple):
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, measures: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of measures."""
        bins = to_bins(self.edges, measures)
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (j, k), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, j], bins[:, k]]
        return 1 / (1 + np.exp(-total))


def to_bins(edges: list[np.ndarray], measures: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, measures[:, k], "right") for k, e in enumerate(edges)], axis=1)


def best_cut(errors: np.ndarray, weights: np.ndarray, low: int, high: int) -> tuple[float, int]:
    """Gain and place of the best cut of the bins from ``low`` to ``high``."""
    e, w = np.cumsum(errors[low:high]), np.cumsum(weights[low:high]) + 1.0
    if len(e) < 2:
        return 0.0, low
    gain = e[:-1] ** 2 / w[:-1] + (e[-1] - e[:-1]) ** 2 / (w[-1] - w[:-1] + 1.0) - e[-1] ** 2 / w[-1]
    cut = int(np.argmax(gain))
    return float(gain[cut]), low + cut + 1


def grow_tree(errors: np.ndarray, weights: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step function over the bins with few leaves, each a Newton step."""
    cuts = [0, len(errors)]
    for _ in range(leaves - 1):
        gain, cut = max(best_cut(errors, weights, a, b) for a, b in zip(cuts, cuts[1:]))
        if gain > 1e-9:
            cuts = sorted({*cuts, cut})
    sums = np.add.reduceat(errors, cuts[:-1]) / (np.add.reduceat(weights, cuts[:-1]) + 1.0)
    return np.repeat(sums, np.diff(cuts))


def grow_pair_tree(errors: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts the first measure once and each side's second measure once."""
    best = (-1.0, np.zeros_like(errors))
    for cut in range(1, BINS):
        gain, steps = 0.0, []
        for half in (slice(0, cut), slice(cut, BINS)):
            e, w = errors[half].sum(axis=0), weights[half].sum(axis=0)
            side_gain, at = best_cut(e, w, 0, BINS)
            gain += side_gain + e.sum() ** 2 / (w.sum() + 1.0)
            values = [e[part].sum() / (w[part].sum() + 1.0) for part in (slice(0, at), slice(at, BINS))]
            steps.append(np.repeat(values, [at, BINS - at])[None, :].repeat(half.stop - half.start, axis=0))
        if gain > best[0]:
            best = (gain, np.concatenate(steps))
    return best


def fit(measures: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, best_pairs: int = 5) -> AdditiveModel:
    """Fit the tables to labelled measures; without both labels every score is the labels' share."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = measures.shape[1]
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(measures[:, k], inner) if len(labels) else np.zeros(BINS - 1) for k in range(width)]
    bins = to_bins(edges, measures)
    base = math.log(share / (1 - share))
    tables, total = np.zeros((width, BINS)), np.full(len(labels), base)

    def errors_by(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cell, labels - chance, cells), np.bincount(cell, chance * (1 - chance), cells)

    for _ in range(rounds if 0 < labels.sum() < len(labels) else 0):
        for k in range(width):
            step = rate * grow_tree(*errors_by(bins[:, k], BINS))
            tables[k] += step
            total += step[bins[:, k]]

    def pair_tree(j: int, k: int) -> tuple[float, np.ndarray]:
        errors, weights = errors_by(bins[:, j] * BINS + bins[:, k], BINS * BINS)
        return grow_pair_tree(errors.reshape(BINS, BINS), weights.reshape(BINS, BINS))

    ranked = sorted(combinations(range(width), 2), key=lambda pair: -pair_tree(*pair)[0])
    pairs = ranked[:best_pairs]
    pair_tables = np.zeros((len(pairs), BINS, BINS))
    for _ in range(rounds // 5 if 0 < labels.sum() < len(labels) else 0):
        for number, (j, k) in enumerate(pairs):
            step = rate * pair_tree(j, k)[1]
            pair_tables[number] += step
            total += step[bins[:, j], bins[:, k]]
    return AdditiveModel(base, edges, tables, pairs, pair_tables)


def train_classifier(documents: DataFrame, labels: DataFrame, sample_labels: int = 20_000) -> AdditiveModel:
    """Fit the model to ``labels`` (``doc_id``, ``quality``) of ``documents``.

    About ``sample_labels`` labels, chosen by a hash of ``doc_id``, take
    part; the model has a few thousand table entries.  Null labels teach
    nothing.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = min(1.0, sample_labels / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = pa.array(list(measure(piece.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("quality"), rows], ["doc_id", "quality", "measures"])

    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", F.col("quality").cast("int"), "text")
    kind = labelled.schema["doc_id"].dataType.simpleString()
    rows = sorted(labelled.mapInArrow(run, f"doc_id {kind}, quality int, measures array<double>").collect())
    measures = np.array([r.measures for r in rows], float).reshape(-1, len(MEASURES))
    return fit(measures, np.array([r.quality for r in rows], float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """All columns of ``documents`` and ``quality_score``, the chance of label 1.

    Rows are scored one by one from their whole text.  Null and empty texts
    share one score, that of a text without words.  An input column called
    ``quality_score`` is replaced.
    """
    kept = documents.select(*[c for c in documents.columns if c.lower() != "quality_score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            scores = pa.array(model.score(measure(piece.column("text"))))
            yield pa.RecordBatch.from_arrays([*piece.columns, scores], [*piece.schema.names, "quality_score"])

    return kept.mapInArrow(run, kept.selectExpr("*", "0D AS quality_score").schema)
