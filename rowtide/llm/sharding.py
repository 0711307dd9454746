"""Shuffle rows into shards of exactly equal row counts.

The rows lie in blocks. How many rows each block sends to each shard is drawn
from the distribution that a uniform shuffle of the whole table would give: a
matrix of hypergeometric counts whose columns add up to the shard sizes. Each
block then permutes its own rows and deals them out by its row of the matrix,
and every shard permutes what it received. The result is a uniform shuffle with
exact shard sizes, and no task sees more than a block or a part of a shard.

Rows are handled by DataFrame functions only. The driver sees one count per
block, and the number of blocks is bounded by ``max_blocks``.
"""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.running import random_key, running_total


def hypergeometric(rng: random.Random, wanted: int, others: int, draws: int) -> int:
    """How many of ``draws`` rows, drawn without replacement, are among the ``wanted``.

    Walks outwards from the likeliest count, so the work grows with the
    standard deviation only.
    """
    low, high = max(0, draws - others), min(wanted, draws)
    if low == high:
        return low
    mode = min(high, max(low, (draws + 1) * (wanted + 1) // (wanted + others + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    at_mode = math.exp(log_choose(wanted, mode) + log_choose(others, draws - mode) - log_choose(wanted + others, draws))
    left = rng.random() - at_mode
    up = down = mode
    p_up = p_down = at_mode
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (wanted - up) * (draws - up) / ((up + 1) * (others - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (others - draws + down) / ((wanted - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def exchange_counts(block_rows: Sequence[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard. Columns add up to shard sizes at most one apart."""
    rng, total = random.Random(seed), sum(block_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in block_rows:
        free, counts = sum(room), []
        for s in range(shards):
            free -= room[s]
            sent = hypergeometric(rng, room[s], free, rows)
            room[s] -= sent
            rows -= sent
            counts.append(sent)
        matrix.append(counts)
    return matrix


def shuffle_to_shards(
    docs: DataFrame, keep: Sequence[str], shards: int = 16, seed: int = 23, rows_per_block: int = 4096, max_blocks: int = 4096
) -> DataFrame:
    """Deal all rows into shards 0 to ``shards`` - 1 by a uniform shuffle.

    ``docs`` needs ``doc_id``; it may be null or repeated. Returns one row per
    input row: ``row`` (a struct of the columns named in ``keep``), ``shard`` and
    ``slot``, the row's place in its shard, counted from 0 without gaps. Shard
    sizes differ by one row at most. Runs with equal ids and seed agree. An
    empty table gives an empty result.
    """
    fine = F.pmod(random_key("doc_id", seed=seed), F.lit(max_blocks)).cast("int")
    fine_rows = docs.groupBy(fine.alias("fine")).agg(F.count("*").alias("rows")).collect()  # at most max_blocks rows
    blocks = max(1, min(max_blocks, sum(r["rows"] for r in fine_rows) // rows_per_block))
    block, found = F.pmod(fine, F.lit(blocks)), Counter()
    for r in fine_rows:
        found[r["fine"] % blocks] += r["rows"]
    counts = exchange_counts([found[b] for b in range(blocks)], shards, seed)
    bounds = [{"_block": b, "_ends": [sum(row[: s + 1]) for s in range(shards)]} for b, row in enumerate(counts)]
    matrix = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(bounds)), "array<struct<_block:int,_ends:array<bigint>>>")))

    local = Window.partitionBy("_block").orderBy("_first", "_id")
    dealt = (
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
            F.col("doc_id").alias("_id"),
            block.alias("_block"),
            random_key("doc_id", seed=seed + 1).alias("_first"),
            random_key("doc_id", seed=seed + 2).alias("_second"),
        )
        .withColumn("_place", F.row_number().over(local))
        .join(F.broadcast(matrix), "_block")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
        .select("row", "_id", "_second", "shard", F.lit(1).alias("_one"))
    )
    return running_total(dealt, "shard", "_second", "_one", ("_id",), "_slot").select("row", "shard", (F.col("_slot") - 1).alias("slot"))
