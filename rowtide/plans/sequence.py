"""A dense 1-based sequence number over a total order, computed in parallel.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order (Spark samples the bounds,
so partitions stay balanced), sorted inside each partition, and numbered by
their place in the partition; a table with one row per partition then gives
each partition its starting offset. That table has at most as many rows as
there are shuffle partitions, so broadcasting it is always cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_sequence(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    partitions: int | None = None,
    distinct: bool = False,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    kept: list | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order``, unique and gapless.

    ``order`` must be a total order (no two rows equal on it). With
    ``distinct=True`` rows equal on ``order`` are taken to be copies and kept
    once; the range partitioning already groups them, so this adds no shuffle.
    ``prepare`` is a narrow transform (a decode, say) applied to the distinct
    rows before they are kept: its result is computed once per row, and later
    filters on its columns read the kept rows instead of recomputing it.
    The kept (persisted) frame is appended to ``kept`` when a list is given,
    so a caller that runs many batches can release it afterwards.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order)
    if distinct:
        ranged = ranged.dropDuplicates(list(order))
    ranged = ranged.sortWithinPartitions(*order)
    if prepare is not None:
        ranged = prepare(ranged)
    tagged = (
        ranged
        .withColumn("_seq_part", F.spark_partition_id())
        .withColumn(
            "_seq_row",
            F.monotonically_increasing_id()
            - F.shiftleft(F.col("_seq_part").cast("bigint"), _ROW_BITS),
        )
    )
    # Both the counts and the rows must come from one execution of the range
    # exchange: Spark samples its bounds with a seed tied to the RDD, so two
    # separate exchanges could split the rows differently. Persisting makes
    # both branches read the same partitions; lost blocks are rebuilt from the
    # same shuffle dependency, hence with the same bounds and row order.
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    if kept is not None:
        kept.append(tagged)
    sizes = tagged.groupBy("_seq_part").agg(F.count(F.lit(1)).alias("_seq_rows"))
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_seq_part", F.coalesce(F.sum("_seq_rows").over(before), F.lit(0)).alias("_seq_base")
    )
    return (
        tagged.join(F.broadcast(offsets), "_seq_part")
        .withColumn(name, F.col("_seq_base") + F.col("_seq_row") + F.lit(1))
        .drop("_seq_part", "_seq_row", "_seq_base")
    )
