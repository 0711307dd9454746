"""What the changes did to the table: each with the row before and after it, counts per group, lost changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.operators import apply as A
from rowtide.plans.keyed_scan import keyed_scan

PLACE = ("log_partition", "log_offset")
ROW = spec.TARGET_COLUMNS[1:]


def _touched(table: DataFrame, changes: DataFrame) -> DataFrame:
    return table.join(changes.select("user_id").distinct(), "user_id", "left_semi")


def table_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per change that took effect, with the stored row before and after it.

    ``changes`` carry their place in the log. ``change_no`` counts the key's
    effective changes among those at hand. A create has no row before it and a
    delete none after it.
    """
    order = ["arrival", *PLACE]
    effects, hot = A.effects_and_hot_keys(_touched(table, changes), changes, order, seq="arrival", keep_marks=True)
    op, took = F.col("op"), F.col("took_effect")
    written = F.struct("name", "enriched_data", F.col("modified_at").alias("last_modified_timestamp"))
    values = [
        A.last_before("_row", F.when(took & (op != spec.OP_DELETE), written)),
        A.last_before("_created", F.when(took & op.isin(spec.OP_CREATE, A.SNAPSHOT_OP), F.col("created_at"))),
        A.sum_before("_earlier", (took & (F.col("_is_mark") == 0)).cast("long")),
    ]
    scanned = A.second_pass(effects, order, values, hot).where(took & (F.col("_is_mark") == 0))
    created = F.when(op == spec.OP_CREATE, F.col("created_at")).otherwise(F.col("_created"))
    before = {c: F.col(f"_row.{c}") for c in ROW if c != "created_timestamp"} | {"created_timestamp": F.col("_created")}
    after = {c: written[c] for c in ROW if c != "created_timestamp"} | {"created_timestamp": created}
    return scanned.select(
        "arrival", *PLACE, "user_id", "op", (F.col("_earlier") + 1).cast("bigint").alias("change_no"),
        *[F.when(op != spec.OP_CREATE, before[c]).alias(f"before_{c}") for c in ROW],
        *[F.when(op != spec.OP_DELETE, after[c]).alias(f"after_{c}") for c in ROW],
    )


def _by_group(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """``users`` with ``key``: the country and tier of their profile, both null for a user without one."""
    known = profiles.select("user_id", "country_code", "tier")
    return users.join(known, "user_id", "left").withColumn("key", F.struct("country_code", "tier"))


def starting_counts(table: DataFrame, profiles: DataFrame) -> DataFrame:
    """The users of each country and tier in the starting table, as ``key`` and ``counts``."""
    none = F.lit(0).cast("bigint")
    started = _by_group(table.select("user_id"), profiles).groupBy("key").agg(F.count(F.lit(1)).alias("started"))
    return started.select("key", F.struct("started", none.alias("created"), none.alias("deleted")).alias("counts"))


def changed_counts(counts: DataFrame, table: DataFrame, changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """New ``counts`` of those groups in which ``changes`` create or delete users of ``table``."""
    done = A.effects(_touched(table, changes), changes).where(F.col("took_effect") & F.col("op").isin(spec.OP_CREATE, spec.OP_DELETE))
    moved = _by_group(done.select("user_id", "op"), profiles).groupBy("key").agg(
        F.count_if(F.col("op") == spec.OP_CREATE).alias("c"), F.count_if(F.col("op") == spec.OP_DELETE).alias("d")
    )

    def total(name: str, more):
        return (F.coalesce(F.col(f"counts.{name}"), F.lit(0)) + more).cast("bigint").alias(name)

    return moved.join(counts.select("key", "counts"), "key", "left").select(
        "key", F.struct(total("started", F.lit(0)), total("created", F.col("c")), total("deleted", F.col("d"))).alias("counts")
    )


def lost_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates and deletes whose before image disagrees with the row stored just before them.

    ``changes`` hold ``before_userId`` and ``before_name``. An image may name
    another key than its event changes, so each image is a question put into
    that key's history: what was the last change that took effect?
    """
    effects = A.effects(table, changes, keep_marks=True)
    op = F.col("op")
    state = F.struct("arrival", (op != spec.OP_DELETE).alias("live"), F.when(op != spec.OP_DELETE, F.col("name")).alias("name"))
    history = effects.where("took_effect").select("user_id", "arrival", F.lit(1).alias("_turn"), state.alias("_state"))
    asked = changes.where(op.isin(spec.OP_UPDATE, spec.OP_DELETE) & F.col("before_userId").isNotNull() & F.col("before_name").isNotNull())
    questions = asked.select(F.col("before_userId").alias("user_id"), "arrival", F.lit(0).alias("_turn"), "op", "before_name")
    both = history.unionByName(questions, allowMissingColumns=True)
    answered = keyed_scan(both, ["user_id"], ["arrival", "_turn"], "arrival", [A.last_before("_last", F.col("_state"))]).where("_turn = 0")
    agrees = F.coalesce(F.col("_last.live") & (F.col("_last.name") == F.col("before_name")), F.lit(False))
    return answered.where(~agrees).select(
        "arrival", "op", "user_id", "before_name", F.col("_last.name").alias("stored_name"),
        F.when(F.col("_last.arrival") > 0, F.col("_last.arrival")).alias("last_change"),
    )
