"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Both cut a text into tokens.  Where a token of each ends at the same byte, the
text is cut into groups; a token is linked to all of the other tokenizer's
tokens in its group.  An inverted index holds, for each pair of linked tokens,
bitmaps of the documents that have it.  Documents are numbered in blocks of 64
and only a bitmap's words that aren't zero are stored, a row each.  Bit planes
beside them tell how many links a document has: the first plane has the lowest
bit of each document's number, the next one the second bit.  Adding up the bits
of a pair's bitmaps counts its documents; reading its planes gives that count
back to the documents.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestage.llm.storage import broadcast_if_small, written
from wirestage.llm.words import pieces

BLOCK = 64
# Text that a task aligns at once: the more, the fewer of its words are new.
TASK_BYTES = 3 << 20
# How byte-level tokenizers cut texts before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where no token has a space after another character, both tokenizers always cut here.
SEPARABLE = re.compile("[!-~¡-ɏ]")
SPACE_ELSEWHERE = re.compile("[^!-~¡-ɏ] ")
BEFORE_SPACE = re.compile("(?<=[!-~¡-ɏ]) ")
# A token with a space after such a character, or after a byte that may be the end of one.
JOINING = re.compile(rb"(?:[!-~]|^[\x80-\xbf]|\xc2[\xa1-\xbf]|[\xc3-\xc8][\x80-\xbf]|\xc9[\x80-\x8f]) ")
DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
PAIR = ["a", "b", "held", "planes"]


@cache
def load_tokenizers(byte_tokenizer: bytes, piece_tokenizer: bytes) -> tuple:
    """Both tokenizers, from their files' content, and the bytes of all their tokens.

    The last item tells whether some token has a space after a character of
    ``SEPARABLE``, so that texts can't be cut before spaces.
    """
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding

    model = json.loads(byte_tokenizer)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the byte-level tokenizer must number its tokens in the order of their merges")
    # Byte-level tokens write each byte as one character: printable ones as themselves, all others from U+0100 on.
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    signs = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    usual = set(merged)
    ranks = {bytes(signs[c] for c in token): i for token, i in model["vocab"].items() if len(token) == 1 or i in usual}
    first = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    first_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        first_bytes[i] = token
    second = SentencePieceProcessor(model_proto=piece_tokenizer)
    second_bytes = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        for i in range(second.get_piece_size())
    ]
    whole = any(map(JOINING.search, (*first_bytes, *second_bytes)))
    return first, first_bytes, second, second_bytes, whole


def ragged(firsts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists that begin at ``firsts``: the places of all elements of the chosen ``rows``, and whose each is."""
    sizes = np.diff(firsts)[rows]
    owners = np.repeat(np.arange(len(rows)), sizes)
    return np.arange(len(owners)) + (firsts[rows] - np.cumsum(sizes) + sizes)[owners], owners


def total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts


def cut_text(text: str) -> list[str]:
    """A text's pieces that no token joins, each without the space before it."""
    return BEFORE_SPACE.split(text) if text[0] == " " or SPACE_ELSEWHERE.search(text) else text.split(" ")


def tokenize(chunks: list[str], tokenizers: tuple) -> tuple[list[np.ndarray], np.ndarray]:
    """Tokens of both tokenizers for all chunks in a row, and which chunks both keep as they are; the others have none.

    Chunks that nothing joins are tokenized a thousand at a time, as one text.
    """
    first, first_bytes, second, second_bytes, _ = tokenizers

    def encode(texts: list[str]) -> Iterator[tuple]:
        spaced = [" " + text for text in texts]
        for text, a, b in zip(spaced, map(first.encode_ordinary, spaced), second.encode(texts, num_threads=1)):
            yield a, b, b"".join(map(first_bytes.__getitem__, a)) == b"".join(map(second_bytes.__getitem__, b)) == text.encode()

    bounds = [0]
    for i, chunk in enumerate(chunks, 1):
        if i - bounds[-1] == 1000 or not ("!" <= chunk[-1:] <= "~" or SEPARABLE.match(chunk[-1:])):
            bounds.append(i)
    if bounds[-1] < len(chunks):
        bounds.append(len(chunks))
    good = np.ones(len(chunks), bool)
    found: tuple[list, list] = [], []
    for (start, end), (a, b, same) in zip(pairwise(bounds), encode([" ".join(chunks[i:j]) for i, j in pairwise(bounds)])):
        if not same:
            alone = list(encode(chunks[start:end]))
            good[start:end] = [fine for _, _, fine in alone]
            a, b = ([t for part in alone if part[2] for t in part[side]] for side in range(2))
        found[0].append(np.array(a, np.int64))
        found[1].append(np.array(b, np.int64))
    return [np.concatenate(side or [np.zeros(0, np.int64)]) for side in found], good


class Chunks:
    """Distinct pieces of text, each tokenized and aligned once.

    ``pairs`` holds the different linked pairs as ``a << 32 | b``.  From
    ``firsts`` of a chunk to that of the next, ``linked`` numbers those of the
    chunk and ``times`` tells how often it has them.
    """

    def __init__(self, chunks: list[str], tokenizers: tuple):
        tokens, self.good = tokenize(chunks, tokenizers)
        widths = [np.fromiter(map(len, table), np.int64, len(table)) for table in (tokenizers[1], tokenizers[3])]
        ends = [np.cumsum(w[t]) for w, t in zip(widths, tokens)]
        lasts = np.cumsum([len(c.encode()) + 1 if good else 0 for c, good in zip(chunks, self.good.tolist())])
        self.sizes = [np.diff(np.searchsorted(e, np.append(0, lasts), "right")) for e in ends]
        cuts = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(cuts, e) for e in ends]
        of_chunk = np.zeros(len(cuts), np.int64)
        of_chunk[groups[0]] = np.repeat(np.arange(len(chunks)), self.sizes[0])
        self.n_groups = np.bincount(of_chunk, minlength=len(chunks))
        # A long group may repeat few tokens, so only different ones are multiplied.
        (left, n_left), (right, n_right) = (total(g << 32 | t, np.ones(len(t), np.int64)) for g, t in zip(groups, tokens))
        bounds = np.searchsorted(right >> 32, np.arange(len(cuts) + 1))
        places, owners = ragged(bounds, left >> 32)
        self.pairs, self.linked = np.unique((left[owners] & 0xFFFFFFFF) << 32 | right[places] & 0xFFFFFFFF, return_inverse=True)
        self.times = n_left[owners] * n_right[places]
        chunk_of_pair = of_chunk[left[owners] >> 32]
        self.firsts = np.searchsorted(chunk_of_pair, np.arange(len(chunks) + 1))
        self.n_links = np.diff(np.append(0, np.cumsum(self.times))[self.firsts])
        self.groups = self.describe(tokens, groups, of_chunk, len(chunks))

    @staticmethod
    def describe(tokens: list, groups: list, of_chunk: np.ndarray, count: int) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for each chunk: the tokens of its groups in their order."""
        sides = np.concatenate([groups[0] * 2, groups[1] * 2 + 1])
        order = np.argsort(sides, kind="stable")
        sides, ids = sides[order], np.concatenate(tokens)[order].tolist()
        owners = of_chunk[sides // 2]
        ends = np.append(sides[1:] != sides[:-1], True)[: len(sides)]
        lasts = np.append(owners[1:] != owners[:-1], True)[: len(sides)]
        marks = np.where(lasts, 3, ends * (1 + sides % 2)).tolist()
        described = [""] * count
        names = list(map(str, range(max(ids, default=0) + 1)))
        signs = [""] * (2 * len(ids))
        signs[::2] = map(names.__getitem__, ids)
        signs[1::2] = map(",|;\n".__getitem__, marks)
        lines = "".join(signs).split("\n")
        for chunk, line in zip(owners[lasts].tolist(), lines):
            described[chunk] = line
        return described


def bitmaps(chunks: Chunks, numbers: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """The ``PAIR`` columns of a block whose document ``owners[i]`` has chunk ``numbers[i]``."""
    places, at = ragged(chunks.firsts, numbers)
    keys, times = total(chunks.linked[places] * BLOCK + owners[at], chunks.times[places])
    numbers = keys // BLOCK
    firsts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(keys)])
    different = chunks.pairs[numbers[firsts]]
    bits = np.uint64(1) << (keys % BLOCK).astype(np.uint64)
    depth = int(times.max(initial=0)).bit_length()
    planes = np.zeros((len(different), depth), np.uint64)
    for plane in range(depth if len(keys) else 0):
        planes[:, plane] = np.bitwise_or.reduceat(np.where(times >> plane & 1, bits, np.uint64(0)), firsts)
    used = depth - (planes[:, ::-1] != 0).argmax(axis=1) if depth else np.zeros(0, np.int64)
    filled = planes[np.arange(depth) < used[:, None]]
    offsets = pa.array(np.append(0, np.cumsum(used)), pa.int32())
    held = np.bitwise_or.reduce(planes, axis=1)
    columns = [different >> 32, different & 0xFFFFFFFF, held.view(np.int64)]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.ListArray.from_arrays(offsets, pa.array(filled.view(np.int64)))], PAIR)


def align_texts(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Tokenize and align all texts: a row for each document and one for each pair in a block of documents.

    ``byte_tokenizer`` is the path of a byte-level tokenizer's JSON file,
    ``piece_tokenizer`` that of a SentencePiece model; both see a space before
    the text.  Document rows have a null ``a``, and ``groups`` as token ids:
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those whose characters a
    tokenizer changes, have no tokens.  A task holds about 3 MB of texts, and a
    longer text whole with some hundred bytes a token.
    """
    with open(byte_tokenizer, "rb") as one, open(piece_tokenizer, "rb") as other:
        files = one.read(), other.read()

    def align(piece: pa.RecordBatch, block: int) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*files)
        known: dict[str, int] = defaultdict(count().__next__)
        parts = ([] if not text else [text] if tokenizers[-1] else cut_text(text) for text in piece.column("text").to_pylist())
        cut = [np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks)) for chunks in parts]
        chunks = Chunks(list(known), tokenizers)
        del known
        cut = [numbers if chunks.good[numbers].all() else numbers[:0] for numbers in cut]
        for start in range(0, len(cut), BLOCK):
            some = cut[start : start + BLOCK]
            owners = np.repeat(np.arange(len(some)), [len(numbers) for numbers in some])
            numbers = np.concatenate(some)
            sums = [np.bincount(owners, x[numbers], len(some)).astype(np.int64) for x in (*chunks.sizes, chunks.n_groups, chunks.n_links)]
            groups = [";".join(map(chunks.groups.__getitem__, numbers.tolist())) for numbers in some]
            rows = pa.RecordBatch.from_arrays([piece.column("doc_id").slice(start, BLOCK), *map(pa.array, sums), pa.array(groups, pa.string())], DOCUMENT)
            for part in (rows, bitmaps(chunks, numbers, owners)):
                yield pa.RecordBatch.from_pydict({
                    "block": np.full(len(part), block + start // BLOCK),
                    "place": pa.array(range(len(part)), pa.int32()) if part is rows else pa.nulls(len(part), pa.int32()),
                    **{f.name: part.column(f.name) if f.name in part.schema.names else pa.nulls(len(part), f.type) for f in fields},
                })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for piece in pieces(batches, "text", TASK_BYTES):
            yield from align(piece, block)
            block += -(-len(piece) // BLOCK)

    id_type = documents.select("doc_id").limit(0).toArrow().schema.field(0)
    longs = [pa.field(c, pa.int64()) for c in DOCUMENT[1:-1]]
    fields = [id_type, *longs, pa.field("groups", pa.string()), *(pa.field(c, pa.int64()) for c in PAIR[:-1]), pa.field("planes", pa.list_(pa.int64()))]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run,
        f"block long, place int, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, a long, b long, held long, planes array<long>",
    )


def count_pairs(index: DataFrame) -> DataFrame:
    """``a``, ``b``, the ``documents`` that link them, all ``links`` and whether no other ``b`` has more documents for this ``a``."""
    links = F.expr("aggregate(transform(planes, (p, i) -> shiftleft(cast(bit_count(p) AS long), i)), 0L, (x, y) -> x + y)")
    links = F.when(F.size("planes") == 1, F.bit_count("held")).otherwise(links)
    counts = index.groupBy("a", "b").agg(F.sum(F.bit_count("held")).alias("documents"), F.sum(links).alias("links"))
    # A token has at most as many partners as the other vocabulary has tokens.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def score_alignments(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their scores, and all pairs with their counts, from the rows of ``align_texts``.

    ``count_sum`` adds up the document counts of all of a document's links, and
    ``n_best`` counts the links whose pair is the best of its ``a``.
    """
    stored = written(aligned, "aligned-texts")
    index = stored.where("a IS NOT NULL").select("block", *PAIR)
    pairs = written(count_pairs(index), "aligned-pairs")

    def give_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, row_block = np.unique(batch.column("block").to_numpy(), return_inverse=True)
            documents, best = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("documents", "best"))
            planes = batch.column("planes")
            firsts = planes.offsets.to_numpy().astype(np.int64)
            bits, rows = ragged(firsts, np.arange(len(batch)))
            values = planes.values.to_numpy()[bits].view(np.uint64)
            weights = 1 << (bits - firsts[rows])
            has, place = np.divmod(np.flatnonzero(np.unpackbits(values.view(np.uint8), bitorder="little")), BLOCK)
            cells = row_block[rows[has]] * BLOCK + place
            sums = np.zeros((2, len(blocks), BLOCK), np.int64)
            for total_of, worth in zip(sums, (documents, best)):
                np.add.at(total_of.reshape(-1), cells, weights[has] * worth[rows[has]])
            at, place = np.nonzero(sums[0])
            yield pa.RecordBatch.from_pydict({"block": blocks[at], "place": pa.array(place, pa.int32()), "count_sum": sums[0][at, place], "n_best": sums[1][at, place]})

    found = index.join(broadcast_if_small(pairs), ["a", "b"]).select("block", "planes", "documents", "best")
    found = found.mapInArrow(give_back, "block long, place int, count_sum long, n_best long").groupBy("block", "place").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    documents = stored.where("a IS NULL").drop(*PAIR).join(found, ["block", "place"], "left")
    return documents.fillna(0, ["count_sum", "n_best"]).drop("block", "place"), pairs
