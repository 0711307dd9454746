"""Exact and near duplicates, and near vectors, against brute force."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import components, embeddings, exact


def groups(n, links):
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("at_once", [20, 10**6])
def test_components_of_few_and_of_many_edges(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", at_once)
    links = [(k + 1, k) for k in range(60) if k % 20 != 19] + [(k, 100) for k in range(101, 140)] + [(7, 7), (200, 200)]
    spark.sparkContext.setJobGroup(f"components-{at_once}", "")
    found = components.components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    root = groups(140, [link for link in links if link[0] < 140])
    assert sorted((r.node, r.component) for r in found) == [(k, root[k]) for k in sorted({x for a, b in links if a != b for x in (a, b)})]
    if at_once > len(links):  # each round leaves shuffle files of every task
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"components-{at_once}")) < 12


def test_exact_duplicates(odd_docs):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact.mark_duplicates(odd_docs, keep=["size"]).collect()}
    assert found == {0: (0, 2), 1: (0, 2), 2: (2, 1), 3: (3, 1), 4: (4, 1), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 2), 9: (8, 2), 10: (10, 1)}
    kept = exact.drop_duplicates(odd_docs.union(odd_docs))
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4, 5, 6, 7, 8, 10]


@pytest.mark.parametrize("hot_share", [1, 3, 10**6])
def test_exact_duplicates_equal_a_grouping(spark, monkeypatch, hot_share):
    monkeypatch.setattr(exact, "HOT_SHARE", hot_share)  # from no hot text to all of them
    rng = random.Random(hot_share)
    docs = [(None if k % 50 == 0 else k, "hot  text" if k % 3 else f"t{rng.randrange(60)}") for k in range(600)]
    smallest, size = {}, {}
    for doc_id, text in docs:
        smallest[text] = min((i for i in (smallest.get(text), doc_id) if i is not None), default=None)
        size[text] = size.get(text, 0) + 1
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = [(r.doc_id, r.keep_id, r.group_size) for r in exact.mark_duplicates(table, keep=[]).collect()]
    assert sorted(found, key=repr) == sorted([(i, smallest[t], size[t]) for i, t in docs], key=repr)
    assert sorted((r.doc_id, r.text) for r in exact.drop_duplicates(table).collect()) == sorted((i, t) for t, i in smallest.items())


def test_index_in_segments_holds_every_text_once(monkeypatch):
    monkeypatch.setattr(exact, "SEGMENT_KEYS", 7)
    rows = [(key, text, key, 1) for key in range(-20, 20) for text in (b"x", b"y", b"x")]
    kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
    batches = [
        pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i : i + 5]), kinds)], ["key", "body", "doc_id", "copies"])
        for i in range(0, len(rows), 5)
    ]
    entries = [tuple(r.values())[2:] for batch in exact.own_keys(iter(batches)) for r in batch.to_pylist()]
    digests = [(hashlib.sha256(text).hexdigest(), copies) for text, copies in ((b"x", 2), (b"y", 1))]
    assert sorted(entries) == sorted((key, digest, key, copies) for key in range(-20, 20) for digest, copies in digests)


def test_hash_table_splits_and_tells_collisions_apart():
    table = exact.ExtendibleHash(bucket_keys=2)
    for key in range(64):
        for text, doc_id, copies in ((b"one", key, 1), (b"two", key, 1), (b"one", key - 1, 2)):
            exact.count_text(table.chain(key), text, doc_id, copies)
    assert all(table.directory[i] is b for b in table.buckets() for i in range(b.low_bits, len(table.directory), 1 << b.depth))
    entries = {(key, bytes(text)): (keep, copies) for b in table.buckets() for key, chain in b.chains.items() for text, keep, copies in chain}
    assert len(table.directory) >= 32 and len(entries) == 128
    assert all(entries[key, b"one"] == (key - 1, 3) for key in range(64))


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(20, 8))
    vectors = [(centers[k % 20] + rng.normal(size=8) * 0.25).tolist() for k in range(200)]
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0] * 5, vectors[0]]
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in (*vectors[:200], vectors[-1])])
    index = [*range(200), 206]
    near_pairs = [(index[i], index[j]) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.9)) if i != j]
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    root = groups(207, near_pairs)
    assert found == {i: (sum(a == i for a, _ in near_pairs), root[i]) for i in range(207)}
