"""Running totals over an order, without a task per group.

A plain window puts a whole group into one task. Here a group is cut into
ranges of its sort key. One small row per range carries the total of all
earlier ranges, so a group of any size is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_BITS = 10


def random_key(*parts: Column | str, seed: int) -> Column:
    """A 64-bit key that orders rows at random, alike in every run with the same seed."""
    return F.xxhash64(F.lit(seed), *parts)


def running_total(
    df: DataFrame, group: str, key: str, value: str, ties: tuple[str, ...], out: str, light: DataFrame | None = None
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` up to this row.

    ``key`` is a uniformly spread 64-bit integer that gives the order, ``ties``
    order rows with equal keys. ``group`` must not be null. ``light`` may hold
    the same rows in a form that is cheaper to read for the totals per range.
    """
    key_range = F.shiftright(key, 64 - RANGE_BITS)
    ranged = df.withColumn("_range", key_range)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        (ranged if light is None else light.withColumn("_range", key_range))
        .groupBy(group, "_range")
        .agg(F.sum(value).alias("_in_range"))
        .select(group, "_range", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(group, "_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_within", F.sum(value).over(within))
        .join(offsets, [group, "_range"])
        .withColumn(out, F.col("_before") + F.col("_within"))
        .drop("_range", "_before", "_within")
    )
