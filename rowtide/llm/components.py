"""Connected components of a graph that may be larger than any machine.

Every round first ties each node's larger neighbours to its smallest one, then
each node's smaller neighbours, until every component is a star around its
smallest node. Edges never outnumber those given, and the number of rounds
grows with the logarithm of a component's size.

Each task first reduces its own edges to stars. Where few edges are left, one
task of bounded size joins them and no round is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import checkpoint_root, release_shuffles

EDGES_AT_ONCE = 1_000_000


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to ``n`` - 1 and the links ``a``-``b``: the smallest node that each can reach."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        if (root[a] == least).all() and (root[b] == least).all():
            return root
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]


def stars_within(edges: DataFrame, at_once: int) -> DataFrame:
    """``edges`` reduced to stars around smallest nodes, for every ``at_once`` edges or so of a task by themselves."""

    def reduce(held: list[np.ndarray]) -> pa.RecordBatch:
        nodes, place = np.unique(np.concatenate(held, axis=1), return_inverse=True)
        a, b = place.reshape(2, -1)
        root = local_roots(a, b, len(nodes))
        away = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[away]), pa.array(nodes[root[away]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            held.append(np.stack([batch.column(c).to_numpy() for c in ("a", "b")]))
            total += len(batch)
            if total > at_once:
                yield reduce(held)
                held, total = [], 0
        if total:
            yield reduce(held)

    return edges.select("a", "b").mapInArrow(run, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's smallest node) for every node in ``edges`` (``a``, ``b``)."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    stars, before = stars_within(edges.where("a != b"), EDGES_AT_ONCE).checkpoint(), None
    while True:
        release_shuffles(spark)
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        few = now[0] <= EDGES_AT_ONCE
        if few:
            stars = stars_within(stars.coalesce(1), EDGES_AT_ONCE).checkpoint()
        if few or now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = smaller.union(least).distinct().checkpoint()
