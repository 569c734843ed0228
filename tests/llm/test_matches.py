"""Near duplicates and benchmark passages against brute force."""

import re
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import xxhash

import corpus_pipeline
from wirestage.llm import decontamination, near_duplicates


def brute_groups(prints):
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    return near_duplicates.lowest_linked(len(prints), *np.nonzero(close))


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    flip = lambda x: x ^ (np.uint64(1) << rng.integers(0, 64, len(x), dtype=np.uint64))
    dense = np.repeat(base[:1], 600)
    prints = np.unique(np.concatenate([base, flip(base[:300]), flip(flip(flip(base[:300]))), flip(flip(dense))]).view(np.int64))
    groups = brute_groups(prints.view(np.uint64))
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    links = near_duplicates.link_fingerprints(table, 2, cell_size=300)
    found = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
    assert all(found.get(int(p), int(p)) == prints[g] for p, g in zip(prints, groups))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d e")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) >= 2)
    assert near_duplicates.fingerprint(" A b\tC d\ne", 3) == expected
    assert near_duplicates.fingerprint("One", 3) == xxhash.xxh64_intdigest(b"one", 42)
    assert near_duplicates.fingerprint(None, 3) == near_duplicates.fingerprint(" ", 3) == 0


def test_groups_of_odd_rows(odd_documents, no_documents):
    rows = near_duplicates.near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.component_id for r in rows if r.doc_id in (100, 101)} == {100}
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcde")
    # Ids are null or repeated on purpose.
    rows = [(1, a), (None, a), (None, b), (None, c), (None, c.upper()), (2, d), (2, d), (2, d.upper()), (3, a), (3, e), (None, None), (None, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted((r.text or "").lower() for r in kept) == ["", a, b, c, d, e]
    assert {r.text.lower(): r.doc_id for r in kept if r.text} == {a: 1, b: None, c: None, d: 2, e: 3}


def test_passages_equal_brute_force(spark, odd_documents, no_documents):
    items = [(1, "Alpha beta gamma delta " * 4), (2, "quiet town"), (3, None), (3, ""), (4, "the river and the stone of a quiet town in winter with lamps along")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = ["x alpha-beta gamma delta " + "ALPHA beta gamma delta " * 3, "the river and the old stone of a quiet TOWN in winter with lamps along", "quiet", "quiet\ntown quiet town"]
    documents = odd_documents.union(spark.createDataFrame([(300 + i, t, None, None, None) for i, t in enumerate(texts)], odd_documents.schema))
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {tuple(w[i : i + 13]): item for item, t in items if (w := words(t)) for i in range(max(1, len(w) - 12))}
    for block_bytes in (1 << 20, 60):
        found = decontamination.find_passages(documents, benchmark, block_bytes=block_bytes).collect()
        assert len(found) == documents.count()
        by_id = {r.doc_id: r for r in found}
        for r in documents.where("doc_id IS NOT NULL AND doc_id != 103").collect():
            w = words(r.text)
            hits = [(i, len(k), item) for k, item in windows.items() for i in range(len(w)) if tuple(w[i : i + len(k)]) == k]
            got = by_id[r.doc_id]
            assert (got.n_words, got.n_hit) == (len(w), len({i + k for i, n, _ in hits for k in range(n)}))
            assert sorted(got["items"]) == sorted({item for *_, item in hits})
        assert 4 in by_id[301].near_items and 4 not in by_id[301]["items"]
    assert decontamination.find_passages(no_documents, benchmark).count() == 0
    assert decontamination.find_passages(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_index_is_written_few_segments_at_a_time(spark):
    documents = spark.createDataFrame([(i, f"the river and stone {i}") for i in range(9)], "doc_id long, text string").coalesce(1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, 1)
    try:
        index = decontamination.index_documents(documents)
    finally:
        spark.conf.set(setting, usual)
    found = [pq.ParquetFile(unquote(urlparse(path).path)).metadata for path in index.inputFiles()]
    sizes = [part.row_group(i).num_rows for part in found for i in range(part.num_row_groups)]
    assert sum(sizes) == 9 and max(sizes) <= decontamination.SEGMENTS_AT_ONCE


def test_crowded_cells_are_linked_across_tasks(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    flip = lambda x: x ^ (np.uint64(1) << rng.integers(0, 64, len(x), dtype=np.uint64))
    prints = np.unique(np.concatenate([base, flip(flip(base)), flip(flip(np.repeat(base[:1], 900))), flip(flip(flip(base[:200])))]).view(np.int64))
    groups = brute_groups(prints.view(np.uint64))
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    crowded = []
    linked = near_duplicates.flipped_links
    monkeypatch.setattr(near_duplicates, "flipped_links", lambda some: crowded.append(some.count()) or linked(some))
    for cell_size in (60, 200, 600):
        links = near_duplicates.link_fingerprints(table, 2, cell_size=cell_size)
        found = {r.node: r.component for r in near_duplicates.connected_components(links).collect()}
        assert all(found.get(int(p), int(p)) == prints[g] for p, g in zip(prints, groups))
    assert crowded
