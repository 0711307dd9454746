"""Mix sources to target weights by weighted fair queueing.

Every document waits in the queue of its source, in random order. Its virtual
finish time is the number of words its source has sent by then, divided by the
source's target. Serving documents by finish time keeps all sources at their
shares at every moment; the mix ends where the total budget is used up. A
source that owes more words than it has sends its documents again, in the same
order, up to ``max_repeats`` times in all.

Everything is built from DataFrame functions. A hot source is spread over many
tasks (see ``running``). Per source one small row exists, and the targets are
worked out over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.running import random_key, running_total
from rowtide.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
TIME_RANGES = 4096
LAST_TIME = 2.0  # every source has sent its target at time 1; the budget ends soon after at the latest


def word_count(text: str = "text"):
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``source_size`` and ``target``.

    Sources in code-point order (null last) take the weights in turn. All words
    are shared out by weight; a target stops at ``max_repeats`` times the
    source's size, and what is left over is shared again by weight among the
    others, until none is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name).cast("long"))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_repeats))
    )
    # The sources that fill up first are those with the least limit per weight.
    # With the first k full, the others get `level` words per weight.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    fits = F.col("level") * F.col("weight") <= F.col("limit")
    first = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(everything)
    return (
        sources.withColumn("level", level)
        .withColumn("level", first["level"])
        .select("source", "source_no", "source_size", F.least(F.col("limit"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, keep: Sequence[str], weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; nulls are allowed in all
    of them. Returns one row per input row: ``row`` (a struct of the columns
    named in ``keep``), ``size`` (words, 0 for a null text), ``source_size``,
    ``target``, ``copies`` (0 to ``max_repeats``) and ``finish`` (the virtual
    finish time of the first copy). Documents without words are never taken, an
    empty table gives an empty result, and equal rows are served one after
    the other.
    """
    queue = ["source", F.col("doc_id").alias("_id"), random_key("doc_id", seed=seed).alias("_order"), word_count().alias("size")]
    checkpoint_root(docs.sparkSession)
    light = docs.select(*queue).checkpoint()  # a few numbers per document: texts are read once for all totals
    targets = source_targets(light, weights, max_repeats).withColumnRenamed("source", "_source")

    def in_queue(rows: DataFrame) -> DataFrame:
        return rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")

    order = ("source_no", "_order", "size", ("_id", "size"), "_sent")
    end = budget_end(running_total(in_queue(light), *order), max_repeats)
    rows = in_queue(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), *queue))
    turns = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    copies = F.size(F.filter(turns, lambda turn: (turn * F.col("source_size") + F.col("_sent")) / F.col("target") <= F.col("_end")))
    return (
        running_total(rows, *order, light=in_queue(light))
        .withColumn("_end", end.scalar())
        .select(
            "row",
            "size",
            "source_size",
            "target",
            F.when(F.col("size") > 0, copies).otherwise(0).alias("copies"),
            F.when(F.col("size") > 0, F.col("_sent") / F.col("target")).alias("finish"),
        )
    )


def budget_end(queued: DataFrame, max_repeats: int) -> DataFrame:
    """One row, ``end``: the finish time of the last document that the total budget pays for.

    The budget is the size of all sources together. Finish times are cut into
    ranges and only the range in which the budget runs out is sorted.
    """
    served = (
        queued.where("size > 0")
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .select("size", ((F.col("_turn") * F.col("source_size") + F.col("_sent")) / F.col("target")).alias("finish"))
        .where(F.col("finish") <= LAST_TIME)
        .withColumn("_slice", F.floor(F.col("finish") * TIME_RANGES))
    )
    slices = served.groupBy("_slice").agg(F.sum("size").alias("words")).withColumn("through", F.sum("words").over(Window.orderBy("_slice")))
    budget = queued.agg(F.sum("size")).scalar()
    last = (
        slices.withColumn("budget", budget)
        .where("through >= budget")
        .agg(F.min(F.struct("_slice", (F.col("budget") - F.col("through") + F.col("words")).alias("left"))).alias("last"))
    )
    in_order = Window.partitionBy("_slice").orderBy("finish")
    return (
        served.withColumn("_last", last.scalar())
        .where(F.col("_slice") == F.col("_last._slice"))
        .withColumn("spent", F.sum("size").over(in_order))
        .agg(
            F.max(F.when(F.col("spent") <= F.col("_last.left"), F.col("finish"))).alias("paid"),
            F.min(F.col("_slice") / TIME_RANGES).alias("slice_start"),
        )
        .select(F.coalesce("paid", "slice_start", F.lit(LAST_TIME)).alias("end"))
    )


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each taken row as often as it is taken, ordered by finish time."""
    repeated = mixed.where("copies > 0").withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    finish = F.col("finish") + (F.col("_turn") - 1) * F.col("source_size") / F.col("target")
    return repeated.withColumn("_finish", finish).repartitionByRange("_finish").sortWithinPartitions("_finish").select("row.*")
