"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds the
vectors of its letters, each permuted by its place; the trigrams of a text,
added up, are the text's profile.  A language's prototype adds up its texts,
and a text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestage.llm.words import pieces

DIMENSIONS = 512
# Letters share a vector if their code points are equal modulo this prime;
# those of the Latin alphabets up to U+00FF are all apart.  0 is a word's edge.
LETTERS = 163
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Letter number of each code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            table[point] = 1 + ord(c.lower()[0]) % LETTERS
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """The letters' vectors as a trigram's first, second and third letter."""
    vectors = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS + 1, DIMENSIONS))
    return np.stack([np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)])


def trigrams(text: str | None) -> np.ndarray:
    """Trigrams of letters and word edges as numbers; none if there is no letter."""
    letters = letter_table()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    letters = np.concatenate([[0], letters, [0]])
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)]
    if len(letters) < 3:
        return letters[:0]
    base = LETTERS + 1
    return (letters[:-2] * base + letters[1:-1]) * base + letters[2:]


def profile(grams: np.ndarray) -> np.ndarray:
    """Sum of the vectors of all trigrams."""
    different, counts = np.unique(grams, return_counts=True)
    first, second, third = letter_vectors()
    base = LETTERS + 1
    total = np.zeros(DIMENSIONS)
    for part in range(0, len(different), 4096):
        some = different[part : part + 4096]
        bound = first[some // base**2] * second[some // base % base] * third[some % base]
        total += counts[part : part + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def train_prototypes(samples: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each ``lang`` from all rows with ``text``; null languages teach nothing.

    Tasks add up their texts, so one row per language and dimension leaves
    each batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            grams: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                grams.setdefault(lang, []).append(trigrams(text.as_py()))
            for lang, some in grams.items():
                total = np.rint(profile(np.concatenate(some))).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * DIMENSIONS), "dimension": np.arange(DIMENSIONS), "total": total}
                )

    sums = samples.where("lang IS NOT NULL").select("text", "lang").mapInArrow(run, "lang string, dimension long, total long")
    prototypes: dict[str, np.ndarray] = {}
    for lang, dimension, total in sums.groupBy("lang", "dimension").agg(F.sum("total")).collect():
        prototypes.setdefault(lang, np.zeros(DIMENSIONS))[dimension] = total
    return prototypes


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its whole ``text``.

    The score is the cosine with the prototype, 0 at least.  Null texts and
    texts without letters get ``und`` with score 0, as do all texts if there
    are no prototypes; equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-9) for n in names]).reshape(-1, DIMENSIONS)

    def identify(text: str | None) -> tuple[str, float]:
        grams = trigrams(text)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        own = profile(grams)
        cosines = matrix @ own / max(np.linalg.norm(own), 1e-9)
        best = int(np.argmax(cosines))
        return names[best], float(np.clip(cosines[best], 0, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = [identify(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
