"""Spelling variants, tokenizer alignment and phrase fingerprints against plain versions of the same."""

import os
import re
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wirestage.llm import alignment, phrases, queries, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def misspelled(spark):
    """Made-up texts with words that differ by one letter, two letters or a swap."""
    counts = {
        "harbour": 60, "harbor": 11, "harbqr": 2, "harburr": 1, "lantern": 30, "lanterns": 31, "lantrn": 3, "lnatern": 2,
        "aaaaaa": 5, "aaaaaaa": 5, "café": 9, "cafés": 9, "caféss": 1, "señora": 25, "senora": 5, "Élan": 4, "ÉlanX": 1,
    }
    rows = [(i, " ".join([word.upper() if i % 7 == 0 and word.isascii() else word] * n)) for i, (word, n) in enumerate(counts.items())]
    return spark.createDataFrame([*rows, (90, None), (91, ""), (None, "1234 !!"), (0, "harbour-harbour")], "doc_id long, text string")


@pytest.mark.parametrize("cell_words", [100_000, 2])
def test_spellings_match_comparing_all_words(misspelled, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    n = Counter()
    for row in misspelled.collect():
        n.update(w for w in re.findall("[A-Za-zÀ-ÿ]+", (row.text or "").translate(str.maketrans(spelling.UPPER, spelling.LOWER))) if len(w) >= 4)
    forms, want = {}, {}
    for word in n:
        near = [w for w in n if one_edit(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        forms[word] = best if best and n[best] >= 5 * n[word] else None
        want[word] = (n[word], len(near))
    got = {r.word: r for r in spelling.group_spellings(misspelled, 4, 1).collect()}
    assert {w: (r.n, r.n_near) for w, r in got.items()} == want
    assert {w: r.form for w, r in got.items()} == forms
    for word, row in got.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert row.root == root and row.form_n == (n[forms[word]] if forms[word] else None)
    assert got["harbqr"].form == "harbor" and got["harbqr"].root == "harbour"


def test_spellings_of_odd_and_missing_texts(odd_documents, no_documents):
    assert spelling.group_spellings(odd_documents).count() > 0
    assert spelling.group_spellings(no_documents).count() == 0


def aligned_by_hand(text: str | None, folder: str) -> tuple[list, list]:
    """Both tokenizers over the whole text, and its groups found by walking along the bytes."""
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    if not text or "▁" in text:
        return [], []
    tokens = first.encode(" " + text, add_special_tokens=False).ids
    places = [len(first.id_to_token(t)) for t in tokens]
    others = second.encode(text)
    widths = [1 if second.is_byte(t) else len(second.id_to_piece(t).replace("▁", " ").encode()) for t in others]
    groups, ends = [], (0, 0)
    one, two, left, right = [], [], list(zip(tokens, places)), list(zip(others, widths))
    while left or right:
        side = ends[0] > ends[1]
        token, width = (right if side else left).pop(0)
        (two if side else one).append(token)
        ends = (ends[0] + width * (not side), ends[1] + width * side)
        if ends[0] == ends[1]:
            groups.append((one, two))
            one, two = [], []
    return tokens, groups


def test_alignment_matches_whole_texts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    # Made up: control strings, odd spaces, characters that only one tokenizer keeps, and a text of one long group.
    texts = [
        "The river and the stone", "the river  and\n the   stone ", "<s> </s> <unk> <|endoftext|> <0x0A>", " x", "a", "", None,
        "naïve café — 東京 \U0001f600 ok", "word▁word", "\t\ttab \xa0x y", "nooooooo " * 50, "─" * 300 + "ⅷ" * 40, "the river and the stone",
    ] * 6
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a string").coalesce(1)
    rows, pairs = alignment.score_alignments(alignment.align_texts(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"))
    by_hand = [aligned_by_hand(t, folder) for t in texts]
    links = [Counter(p for one, two in groups for p in product(one, two)) for _, groups in by_hand]
    documents = Counter(p for found in links for p in found)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for row in rows.collect():
        (tokens, groups), found = by_hand[row.doc_id], links[row.doc_id]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (row.n_a, row.n_groups, row.n_links) == (len(tokens), len(groups), found.total())
        assert row.count_sum == sum(n * documents[p] for p, n in found.items())
        assert row.n_best == sum(n for p, n in found.items() if documents[p] == highest[p[0]])
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == {p: (n, sum(found[p] for found in links)) for p, n in documents.items()}


def test_only_tokens_that_join_words_keep_texts_whole():
    folder = Path(os.environ["TOKENIZER_DIR"])
    files = [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    tokenizers = alignment.load_tokenizers(*files)
    # Some tokens have a space after a no-break space, where texts are never cut.
    assert any("\xa0 ".encode() in token for token in tokenizers[1])
    assert not tokenizers[-1]
    assert all(alignment.JOINING.search(f"{c} x".encode()[-k:]) for c in "a!~¡éÿɏ" for k in range(3, len(c.encode()) + 3))
    assert not any(alignment.JOINING.search(token.encode()) for token in ("  ", " a", "\xa0 ", " \xa0 \xa0", "ɐ ", "中 ", "\n "))


def test_alignment_of_odd_and_missing_texts(spark, odd_documents, no_documents):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rows, _ = alignment.score_alignments(alignment.align_texts(odd_documents, *files))
    assert rows.count() == odd_documents.count()
    assert rows.where("n_a = 0").count() == 2
    rows, pairs = alignment.score_alignments(alignment.align_texts(no_documents, *files))
    assert rows.count() == pairs.count() == 0


def phrases_by_hand(text: bytes) -> set[bytes]:
    seen, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            seen.add(text[start:end])
            start = end
    return seen


def test_fingerprints_estimate_shared_phrases(spark, odd_documents):
    texts = [t or "" for (t,) in odd_documents.select("text").limit(30).collect()]
    rng = np.random.default_rng(5)
    long = [" ".join(rng.choice(["river", "stone", "lamp", "quiet", "winter", "narrow", "town", "every"], 900)) for _ in range(4)]
    pairs = [(a, b) for a in texts[:6] for b in texts[:12]] + [(a[:3000] + b[3000:], a) for a in long for b in long] + [("", ""), ("", "x"), (None, ""), ("a" * 5000, "a" * 4000)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, one string, other string")
    prints = phrases.fingerprint_texts(df, {"one": "x", "other": "y"}).withColumn("near", phrases.likeness("x", "y"))
    for row in prints.collect():
        a, b = (phrases_by_hand((t or "").encode()) for t in pairs[row.id])
        share = len(a & b) / len(a | b) if a | b else 1.0
        assert row.near == pytest.approx(share, abs=1e-9 if len(a | b) <= phrases.HASHES else 0.2)
        assert (row.x == row.y) == (a == b) or len(a | b) > phrases.HASHES


def test_fingerprints_keep_other_columns(odd_documents, no_documents):
    prints = phrases.fingerprint_texts(odd_documents, {"text": "fingerprint"})
    assert prints.columns == ["doc_id", "lang", "source", "shard", "fingerprint"]
    assert prints.where("fingerprint = ''").count() == 2
    assert prints.groupBy("doc_id", "lang", "source", "shard").count().exceptAll(odd_documents.groupBy("doc_id", "lang", "source", "shard").count()).count() == 0
    assert phrases.fingerprint_texts(no_documents, {"text": "fingerprint"}).count() == 0


def test_alignment_query_reads_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = queries.tokenizer_alignment(spark, folder)
    assert rows.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert rows.where(F.length("groups_sha256") == 64).count() == rows.where("n_a > 0").count()
