"""Mixing and sharding with DataFrame functions only."""

import random
from collections import Counter

from rowtide.llm import mixing, sharding


def test_targets_are_filled_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("b", 100), ("a", 1000), (None, 10), ("c", 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert {k: round(v, 6) for k, v in found.items()} == {"a": 780.0, "b": 300.0, "c": 0.0, None: 30.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(["w"] * rng.randrange(40)), "big" if k % 3 else f"s{k % 7}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(mixing.mix(d, keep=["doc_id", "source"]).collect()) for d in (docs, docs.repartition(5)))
    assert first == again and len(first) == 3000
    taken, target = Counter(), {}
    for r in first:
        taken[r.row.source] += r["size"] * r.copies
        target[r.row.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - t) <= 80 for s, t in target.items())
    assert mixing.mixed_rows(mixing.mix(docs, keep=docs.columns)).count() == sum(r.copies for r in first)


def test_odd_rows_and_empty_table(odd_docs):
    assert mixing.mix(odd_docs, keep=odd_docs.columns).count() == 11
    assert mixing.mix(odd_docs.where("false"), keep=["doc_id"]).count() == 0
    assert sharding.shuffle_to_shards(odd_docs.where("false"), keep=["doc_id"]).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(odd_docs, spark):
    docs = spark.range(1003).selectExpr("id as doc_id", "-1 as shard")
    rows = sharding.shuffle_to_shards(docs, keep=docs.columns, shards=4, rows_per_block=50).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert sorted(len(v) for v in slots.values()) == [250, 251, 251, 251] and all(v == list(range(len(v))) for v in slots.values())
    assert len({r.row.doc_id for r in rows}) == 1003
    assert sharding.shuffle_to_shards(odd_docs.union(odd_docs), keep=["text"], shards=3).count() == 22


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = random.Random(7)
    draws = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    mean = sum(draws) / len(draws)
    assert abs(mean - 6) < 0.05 and abs(sum((d - mean) ** 2 for d in draws) / len(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
