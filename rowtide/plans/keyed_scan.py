"""Running values per key, in key order, that stay parallel when one key is hot.

A window partitioned by key sends all of a key's rows to one task; a key that
holds a third of the log would then stall the job. Here keys with at least
``hot_rows`` rows are split into chunks of consecutive rows (by a sequence
number that follows the order), each chunk is scanned as its own window
partition, and each chunk's summary is carried into the chunks after it. The
carry step works on one row per chunk, not per event. Keys below the threshold
form a single chunk and skip the carry.

Supported running values (strictly before the current row unless noted):

* ``last``  - last non-null value of a column before the row
* ``next``  - first non-null value of a column after the row
* ``lead``  - value in the next row, of a column that is never null; needs no second sort
* ``max``   - maximum of a column before the row
* ``sum``   - sum of a column before the row
* ``total`` - sum of a column over all of the key's rows
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.plans.sequence import with_sequence

DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_CHUNK_ROWS = 1_000_000


@dataclass(frozen=True)
class Running:
    name: str
    kind: str
    value: Column


def last_before(name: str, value: Column) -> Running:
    return Running(name, "last", value)


def next_after(name: str, value: Column) -> Running:
    return Running(name, "next", value)


def in_next_row(name: str, value: Column) -> Running:
    return Running(name, "lead", value)


def max_before(name: str, value: Column) -> Running:
    return Running(name, "max", value)


def sum_before(name: str, value: Column) -> Running:
    return Running(name, "sum", value)


def key_total(name: str, value: Column) -> Running:
    return Running(name, "total", value)


def find_hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame | None:
    """All keys with at least ``hot_rows`` rows, or None if there is none.

    One aggregation, combined map-side. The keys stay a DataFrame of any length;
    the driver only learns whether there is one.
    """
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ks_n")).where(F.col("_ks_n") >= F.lit(hot_rows)).select(*keys)
    return None if hot.isEmpty() else hot


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    seq: str,
    values: Sequence[Running],
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    hot_keys: DataFrame | None = None,
    detect: bool = True,
) -> DataFrame:
    """Add one column per ``values`` entry, computed per ``keys`` in ``order``.

    ``seq`` is a dense, non-decreasing number along ``order`` over all rows
    (the arrival sequence, for instance); it only decides chunk boundaries.
    With ``detect=False``, ``hot_keys`` is what ``find_hot_keys`` returned before.
    With no hot key the scan is one window partitioned by key. With no
    ``keys`` the whole table is one key and is always chunked.
    """
    keys = list(keys)
    order = list(order)
    if keys and hot_keys is None and detect:
        hot_keys = find_hot_keys(df, keys, hot_rows)
    if keys and hot_keys is None:
        return _plain_scan(df, keys, order, values)
    return _chunked_scan(df, keys, order, seq, values, chunk_rows, hot_keys)


def keyed_scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[Running],
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """``keyed_scan`` for an order with no ready sequence number.

    The dense sequence that places chunk boundaries (a range shuffle on keys
    and order) is built only when some key is hot; otherwise the scan is a
    plain keyed window and needs none. ``order`` must be total within a key.
    """
    keys, order = list(keys), list(order)
    hot = find_hot_keys(df, keys, hot_rows)
    if hot is None:
        return _plain_scan(df, keys, order, values)
    numbered = with_sequence(df, [*keys, *order], "_ks_seq")
    return _chunked_scan(numbered, keys, order, "_ks_seq", values, chunk_rows, hot).drop("_ks_seq")


def _within(kind: str, col: Column, rows, before, after, whole) -> Column:
    if kind == "lead":
        return F.lead(col).over(rows)
    if kind == "last":
        return F.last(col, ignorenulls=True).over(before)
    if kind == "next":
        return F.last(col, ignorenulls=True).over(after)
    if kind == "max":
        return F.max(col).over(before)
    if kind == "sum":
        return F.coalesce(F.sum(col).over(before), F.lit(0))
    if kind == "total":
        return F.coalesce(F.sum(col).over(whole), F.lit(0))
    raise ValueError(f"unknown running value kind {kind!r}")


def _plain_scan(df: DataFrame, keys, order, values) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Read backwards, what follows a row comes before it: a growing frame, which takes linear time.
    after = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    out = df
    for r in values:
        out = out.withColumn(r.name, _within(r.kind, r.value, w, before, after, whole))
    return out


def _chunked_scan(df: DataFrame, keys, order, seq, values, chunk_rows, hot_keys) -> DataFrame:
    inputs = df
    for i, r in enumerate(values):
        inputs = inputs.withColumn(f"_ks_in{i}", r.value)
    if keys:
        marked = inputs.join(hot_keys.withColumn("_ks_hot", F.lit(True)), keys, "left").withColumn(
            "_ks_hot", F.coalesce(F.col("_ks_hot"), F.lit(False))
        )
    else:
        marked = inputs.withColumn("_ks_hot", F.lit(True))
    marked = marked.withColumn(
        "_ks_chunk",
        F.when(F.col("_ks_hot"), F.floor(F.col(seq) / F.lit(chunk_rows))).otherwise(F.lit(0)).cast("bigint"),
    )
    part = keys + ["_ks_chunk"]
    marked = marked.repartition(*[F.col(c) for c in part])

    w = Window.partitionBy(*part).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*part)
    scanned = marked
    for i, r in enumerate(values):
        scanned = scanned.withColumn(f"_ks_w{i}", _within(r.kind, F.col(f"_ks_in{i}"), w, before, after, whole))

    order_struct = [F.col(c) for c in order]
    summaries = []
    for i, r in enumerate(values):
        col = F.col(f"_ks_in{i}")
        if r.kind == "last":
            s = F.max(F.when(col.isNotNull(), F.struct(*order_struct, col.alias("v")))).getField("v")
        elif r.kind in ("next", "lead"):
            s = F.min(F.when(col.isNotNull(), F.struct(*order_struct, col.alias("v")))).getField("v")
        elif r.kind == "max":
            s = F.max(col)
        else:
            s = F.sum(col)
        summaries.append(s.alias(f"_ks_s{i}"))
    chunk_stats = scanned.where(F.col("_ks_hot")).groupBy(*part).agg(*summaries)

    cw = Window.partitionBy(*keys).orderBy("_ks_chunk") if keys else Window.orderBy("_ks_chunk")
    c_before = cw.rowsBetween(Window.unboundedPreceding, -1)
    c_after = Window.partitionBy(*(keys or [])).orderBy(F.desc("_ks_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    c_whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    carries = []
    for i, r in enumerate(values):
        s = F.col(f"_ks_s{i}")
        if r.kind == "last":
            c = F.last(s, ignorenulls=True).over(c_before)
        elif r.kind in ("next", "lead"):
            c = F.last(s, ignorenulls=True).over(c_after)
        elif r.kind == "max":
            c = F.max(s).over(c_before)
        elif r.kind == "sum":
            c = F.sum(s).over(c_before)
        else:
            c = F.sum(s).over(c_whole)
        carries.append(c.alias(f"_ks_c{i}"))
    carry = chunk_stats.select(*part, *carries)

    joined = scanned.join(carry, part, "left")
    out = joined
    for i, r in enumerate(values):
        w_col, c_col = F.col(f"_ks_w{i}"), F.col(f"_ks_c{i}")
        if r.kind in ("last", "next", "lead"):
            final = F.coalesce(w_col, c_col)
        elif r.kind == "max":
            final = F.greatest(w_col, c_col)
        elif r.kind == "sum":
            final = w_col + F.coalesce(c_col, F.lit(0))
        else:
            final = F.when(c_col.isNotNull(), c_col).otherwise(w_col)
        out = out.withColumn(r.name, final)
    drop = [c for c in out.columns if c.startswith("_ks_")]
    return out.drop(*drop)
