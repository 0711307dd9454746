"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one are laid on a grid whose cells are as wide as two linked
vectors can lie apart. The axes are the directions in which the data spread
most. In the lexicographic order of the cells, near vectors lie in near
stretches of the sequence. Pairs of stretches are halved again and again; a pair
whose bounding boxes lie too far apart is dropped with everything in it. What
remains is compared exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import components, local_roots
from rowtide.session import new_work_dir

AXES = 6
BLOCK_ROWS = 8192
MOST_BLOCKS = 2048
ROWS_AT_ONCE = 1024


def unit_vectors(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors (in double precision) of the usable vectors of length ``size``."""
    ids, column = batch.column("vec_id"), batch.column("embedding")
    fits = np.flatnonzero(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False), nan=-1) == size)
    ids, column = ids.take(pa.array(fits)), column.take(pa.array(fits))
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    with np.errstate(all="ignore"):
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=0)  # keeps the squares in range
        vectors = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    usable = np.isfinite(vectors).all(axis=1) & np.array(ids.is_valid())
    return ids.to_numpy(zero_copy_only=False)[usable].astype(np.int64), vectors[usable]


def leading_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The ``AXES`` directions of largest variance, from sums over all vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = unit_vectors(batch, size)[1]
            rows = np.column_stack([rows, np.ones(len(rows))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "part"])

    sums = vectors.mapInArrow(run, "cell int, part double").groupBy("cell").agg(F.sum("part").alias("total")).orderBy("cell").collect()
    total = np.array([r["total"] for r in sums]).reshape(size + 1, size + 1)
    n = max(total[-1, -1], 1)
    mean = total[-1, :-1] / n
    return np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :AXES]


def near_blocks(low: np.ndarray, high: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Pairs of blocks (first <= second) whose boxes come within ``reach``, by halving intervals of the sequence."""

    def apart(a: slice, b: slice) -> bool:
        gap = np.maximum(low[b].min(axis=0) - high[a].max(axis=0), low[a].min(axis=0) - high[b].max(axis=0))
        return (np.maximum(gap, 0) ** 2).sum() > reach**2

    found, todo = [], [(0, len(low), 0, len(low))] if len(low) else []
    while todo:
        a, b, c, d = todo.pop()
        if apart(slice(a, b), slice(c, d)):
            continue
        if b - a == 1 and d - c == 1:
            found.append((a, c))
        elif (a, b) == (c, d):
            m = (a + b) // 2
            todo += [(a, m, a, m), (a, m, m, b), (m, b, m, b)]
        elif b - a >= d - c:
            m = (a + b) // 2
            todo += [(a, m, c, d), (m, b, c, d)]
        else:
            m = (c + d) // 2
            todo += [(a, b, c, m), (a, b, m, d)]
    return found


def linked(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` with a cosine of ``least`` or more."""
    first, second = [], []
    for k in range(0, len(a), ROWS_AT_ONCE):
        i, j = np.nonzero(a[k : k + ROWS_AT_ONCE] @ b.T >= least)
        first.append(i + k)
        second.append(j)
    return np.concatenate(first), np.concatenate(second)


def links_of_size(vectors: DataFrame, size: int, least: float) -> DataFrame:
    """``vec_id``, ``links`` and ``root`` per compared pair of blocks, for vectors of length ``size``."""
    spark, reach = vectors.sparkSession, float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-9
    axes = leading_axes(vectors, size)
    width = axes.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = unit_vectors(batch, size)
            cells = pa.array(list(np.floor(rows @ axes / max(reach, 1e-6)).astype(np.int32)), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(ids), cells, pa.array(list(rows), pa.list_(pa.float64()))], ["vec_id", "cells", "embedding"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [unit_vectors(batch, size) for batch in batches]
        if sum(len(p[0]) for p in parts):
            ids, rows = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            spread = rows @ axes
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "block": TaskContext.get().partitionId(),
                        "low": spread.min(axis=0).tolist(),
                        "high": spread.max(axis=0).tolist(),
                        "ids": ids.tobytes(),
                        "rows": rows.tobytes(),
                    }
                ],
                schema=pa.schema([("block", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("rows", pa.binary())]),
            )

    path = new_work_dir(spark, "vector-blocks")
    blocks = max(1, min(MOST_BLOCKS, -(-vectors.count() // BLOCK_ROWS)))
    placed = vectors.mapInArrow(place, "vec_id bigint, cells array<int>, embedding array<double>")
    in_order = placed.repartitionByRange(blocks, *[F.col("cells")[k] for k in range(width)], "vec_id").select("vec_id", "embedding")
    in_order.mapInArrow(gather, "block int, low array<double>, high array<double>, ids binary, rows binary").write.parquet(path)
    stored = spark.read.parquet(path)
    boxes = stored.select("block", "low", "high").orderBy("block").collect()  # at most MOST_BLOCKS rows
    low, high = (np.array([r[c] for r in boxes]).reshape(len(boxes), width) for c in ("low", "high"))
    partners: dict[int, list[str]] = {r["block"]: [] for r in boxes}
    for a, b in near_blocks(low - 1e-9, high + 1e-9, reach):
        for k in {a, b}:
            partners[boxes[k]["block"]].append(f"{a}-{b}")
    pairs = spark.createDataFrame(list(partners.items()), "block int, pairs array<string>")

    def compare(group: pa.Table) -> pa.Table:
        ids = [np.frombuffer(x, np.int64) for x in group.column("ids").to_pylist()]
        rows = [np.frombuffer(x).reshape(-1, size) for x in group.column("rows").to_pylist()]
        i, j = linked(rows[0], rows[-1], least)
        if len(rows) == 1:
            ids, i, j = ids[0], *(x[i != j] for x in (i, j))
            count = np.bincount(i, minlength=len(ids))
        else:
            ids, j = np.concatenate(ids), j + len(rows[0])
            count = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        root, some = ids[local_roots(i, j, len(ids))], count > 0
        return pa.table({"vec_id": ids[some], "links": count[some], "root": root[some]})

    return stored.select("block", "ids", "rows").join(F.broadcast(pairs), "block").select("ids", "rows", F.explode("pairs").alias("pair")).groupBy("pair").applyInArrow(compare, "vec_id bigint, links bigint, root bigint")


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links between all vectors with a cosine of ``least`` or more.

    ``vectors`` has ``vec_id`` (whole numbers) and ``embedding``. Returns per row
    ``vec_id``, ``n_links`` (other vectors linked directly) and ``component_id``
    (the smallest id reachable by links, itself included). Vectors that are
    null, zero, or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths or with a null id. An empty table gives an
    empty result.
    """
    narrow = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = narrow.where("vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null)")
    sizes = [r[0] for r in usable.select(F.size("embedding")).distinct().collect()]  # lengths in use, usually one
    found = [links_of_size(usable.where(F.size("embedding") == size), size, least) for size in sizes]
    links = found[0] if found else usable.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root"))
    for more in found[1:]:
        links = links.union(more)
    links = links.checkpoint()
    reached = components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    per_vector = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (
        narrow.select("vec_id")
        .join(per_vector, "vec_id", "left")
        .join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
