"""Fingerprints of texts from the phrases that Lempel-Ziv compression finds.

A text is parsed into phrases, each the shortest piece that is not in the
text's dictionary yet; the phrase then joins the dictionary.  Texts that would
compress well together share many phrases.  The lowest hashes of a text's
phrases are its fingerprint, from which the share of common phrases can be
estimated without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestage.llm.words import pieces

# Lowest hashes kept of a text: an estimate is off by about 0.04.
HASHES = 128
# The hash of a phrase adds up its bytes, each times a power of this number.
BASE = 0x9E3779B97F4A7C13
BACK = pow(BASE, -1, 1 << 64)


def phrase_ends(text: bytes) -> list[int]:
    """Where each new phrase of a text ends.  A rest that repeats a phrase adds none."""
    root: dict = {}
    node, ends = root, []
    for end, byte in enumerate(text, 1):
        if byte in node:
            node = node[byte]
        else:
            node[byte] = {}
            ends.append(end)
            node = root
    return ends


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def phrase_hashes(text: bytes, ups: np.ndarray, downs: np.ndarray) -> np.ndarray:
    """32-bit hashes of a text's phrases, the same wherever a phrase stands."""
    ends = np.array(phrase_ends(text), np.int64)
    starts = np.append(0, ends[:-1])[: len(ends)]
    sums = np.append(np.uint64(0), np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * ups[: len(text)]))
    hashes = (sums[ends] - sums[starts]) * downs[starts]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(32)).astype(">u4")


def fingerprint_texts(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``table`` with its text columns replaced by their fingerprints.

    ``columns`` maps each text column to the name of its fingerprint, which
    must not be that of another column.  A fingerprint has eight hexadecimal
    digits for each of its hashes, the lowest first.  Null and empty texts
    have an empty one.  A task holds one batch of rows and, for the text at
    hand, about 50 bytes a character.  Texts that a batch repeats are parsed
    once.
    """
    others = [c for c in table.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(iter([batch]), next(iter(columns))):
                texts = {c: piece.column(c).to_pylist() for c in columns}
                longest = max((len(t) for column in texts.values() for t in column if t), default=0)
                ups, downs = powers(BASE, longest + 1), powers(BACK, longest + 1)
                known: dict[bytes, str] = {}
                prints = []
                for column in texts.values():
                    for text in column:
                        if (text := text or b"") not in known:
                            known[text] = np.unique(phrase_hashes(text, ups, downs))[:HASHES].tobytes().hex()
                    prints.append(pa.array([known[t or b""] for t in column], pa.string()))
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in others), *prints], [*others, *columns.values()])

    kinds = ", ".join([*(f"`{c}` {table.schema[c].dataType.simpleString()}" for c in others), *(f"`{c}` string" for c in columns.values())])
    return table.select(*others, *(F.col(c).cast("binary").alias(c) for c in columns)).mapInArrow(run, kinds)


def likeness(a: str, b: str) -> Column:
    """Estimated share of two fingerprints' phrases that both texts have, from 0 to 1.

    The lowest hashes of both together are a random sample of all phrases.
    Two empty fingerprints are alike.
    """

    def shares(left: list, right: list) -> Iterator[float]:
        for one, other in zip(left, right):
            x, y = (np.frombuffer(bytes.fromhex(f), ">u4") for f in (one, other))
            sample = np.union1d(x, y)[:HASHES]
            yield np.isin(sample, np.intersect1d(x, y)).mean() if len(sample) else 1.0

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(shares(pc.fill_null(left, "").to_pylist(), pc.fill_null(right, "").to_pylist()), pa.float64())

    return compare(a, b)
