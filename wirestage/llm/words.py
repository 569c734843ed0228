"""Splitting an Arrow column of texts into words, whole batches at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts: their bytes, and where each text's words begin."""

    values: pa.Array
    firsts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the n + 1 bounds between them; null is empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Runs of the bytes that ``word_bytes`` (256 booleans) marks, with A-Z lower-cased.

    All separators must be ASCII, so that no character is cut.
    """
    data, bounds = text_bytes(texts)
    inside = np.append(word_bytes[data], False)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1]
    begins[edges] = inside[edges]
    stops = inside[:-1] & (begins[1:] | ~inside[1:])
    starts = np.flatnonzero(begins)
    offsets = np.append(0, np.cumsum(np.flatnonzero(stops) + 1 - starts))
    packed = LOWER[data[inside[:-1]]]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    return Words(values, np.searchsorted(starts, bounds))


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``most_bytes`` of text each, one row at least.

    After the last one, Arrow gives its free memory back: Python workers live
    on, idle, beside tasks that run no Python.
    """
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()
