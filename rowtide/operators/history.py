"""Views of the apply over time: net changes, versions, daily counts, lifecycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions import envelope as E
from rowtide.operators import apply as A

TARGET = list(spec.TARGET_COLUMNS)


def net_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One net change per touched key: insert, update, delete or none, with the final row."""
    scanned = A.last_cd_before(changes.select(*A.CHANGE_COLUMNS))
    merged = A.merge_snapshot(snapshot, A.net_per_key(scanned)).where(F.col("events").isNotNull())
    action = (
        F.when(~F.col("live_start") & F.col("live_end"), F.lit("insert"))
        .when(F.col("live_start") & ~F.col("live_end"), F.lit("delete"))
        .when(F.col("live_start") & F.col("live_end") & (F.col("effective") > 0), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    keep = action.isin("insert", "update")
    return merged.select(
        "user_id",
        action.alias("action"),
        *[F.when(keep, F.col(c)).alias(c) for c in TARGET[1:]],
        F.col("events").cast("bigint").alias("events"),
        F.col("effective").cast("bigint").alias("effective"),
    )


def orphan_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Updates and deletes that found no live row, and whether the key had ever been live."""
    eff, hot = A.effects_and_hot_keys(snapshot, changes, keep_marks=True)
    ever = A.second_pass(
        eff, ["arrival"],
        [A.last_before("_ever", F.when(F.col("op").isin(spec.OP_CREATE, A.SNAPSHOT_OP), F.lit(True)))], hot,
    )
    return ever.where(
        (F.col("_is_mark") == 0) & F.col("op").isin(spec.OP_UPDATE, spec.OP_DELETE) & ~F.col("live_before")
    ).select("arrival", "user_id", "op", F.coalesce(F.col("_ever"), F.lit(False)).alias("ever_live"))


def duplicate_creates(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Creates that hit a live key, with the arrival of the create that made it live."""
    eff, hot = A.effects_and_hot_keys(snapshot, changes, keep_marks=True)
    starts = F.when(
        F.col("took_effect") & F.col("op").isin(spec.OP_CREATE, A.SNAPSHOT_OP), F.col("arrival")
    )
    since = A.second_pass(eff, ["arrival"], [A.last_before("_since", starts)], hot)
    return since.where(
        (F.col("_is_mark") == 0) & (F.col("op") == spec.OP_CREATE) & F.col("live_before")
    ).select("arrival", "user_id", "name", F.when(F.col("_since") > 0, F.col("_since")).alias("live_since"))


def row_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Version history: the starting row is version 0; each effective c or u opens the next."""
    eff, hot = A.effects_and_hot_keys(snapshot, changes, keep_marks=True)
    opens = F.col("took_effect") & F.col("op").isin(spec.OP_CREATE, spec.OP_UPDATE)
    starts = F.col("took_effect") & F.col("op").isin(spec.OP_CREATE, A.SNAPSHOT_OP)
    scanned = A.second_pass(
        eff.where("took_effect"), ["arrival"],  # ignored events neither open nor close a version
        [
            A.sum_before("_opened_before", opens.cast("long")),
            A.in_next_row("_closed_by", F.col("arrival")),
            A.last_before("_created", F.when(starts, F.col("created_at"))),
        ],
        hot,
    )
    is_mark = F.col("_is_mark") == 1
    versions = scanned.where(is_mark | opens)
    created = F.when(F.col("op").isin(spec.OP_CREATE, A.SNAPSHOT_OP), F.col("created_at")).otherwise(F.col("_created"))
    return versions.select(
        "user_id",
        "name",
        "enriched_data",
        created.alias("created_timestamp"),
        F.col("modified_at").alias("last_modified_timestamp"),
        F.when(is_mark, F.lit(0)).otherwise(F.col("_opened_before") + 1).cast("bigint").alias("version"),
        F.when(~is_mark, F.col("arrival")).alias("opened_by"),
        F.col("_closed_by").alias("closed_by"),
        F.col("_closed_by").isNull().alias("is_current"),
    )


def user_lifecycles(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Per touched key: effective creates, updates, deletes, ignored events, live periods, final state."""
    eff = A.effects(snapshot, changes)
    op, took = F.col("op"), F.col("took_effect")
    per_key = eff.groupBy("user_id").agg(
        F.sum((took & (op == spec.OP_CREATE)).cast("long")).alias("created"),
        F.sum((took & (op == spec.OP_UPDATE)).cast("long")).alias("updated"),
        F.sum((took & (op == spec.OP_DELETE)).cast("long")).alias("deleted"),
        F.sum((~took).cast("long")).alias("ignored"),
        F.max(F.col("started_live").cast("int")).alias("_started"),
        F.max(F.struct("arrival", F.col("live_after").alias("v"))).getField("v").alias("live_at_end"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
    return per_key.select(
        "user_id", "created", "updated", "deleted", "ignored",
        (F.col("created") + F.col("_started")).cast("bigint").alias("lives"),
        "live_at_end", "first_arrival", "last_arrival",
    )


def daily_live_rows(snapshot: DataFrame, changes: DataFrame, record_days: DataFrame) -> DataFrame:
    """Live rows at each day's end and that day's effective creates, updates and deletes.

    ``record_days`` holds the ``day`` of every record; the report covers each
    day from its first to its last, days without valid events included.
    """
    eff = A.effects(snapshot, changes).withColumn("day", E.utc_day(F.col("log_ts")))
    op, took = F.col("op"), F.col("took_effect")
    per_day = eff.groupBy("day").agg(
        F.sum((took & (op == spec.OP_CREATE)).cast("long")).alias("inserted"),
        F.sum((took & (op == spec.OP_UPDATE)).cast("long")).alias("updated"),
        F.sum((took & (op == spec.OP_DELETE)).cast("long")).alias("deleted"),
    )
    span = record_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    start_rows = snapshot.agg(F.count(F.lit(1))).scalar()
    # One row per calendar day: the running sum is over a table as long as the span.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    full = days.join(per_day, "day", "left").na.fill(0, ["inserted", "updated", "deleted"])
    return full.select(
        "day",
        (start_rows + F.sum(F.col("inserted") - F.col("deleted")).over(running)).cast("bigint").alias("live_rows"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("updated").cast("bigint").alias("updated"),
        F.col("deleted").cast("bigint").alias("deleted"),
    )


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two versions of the table, with the changed columns."""
    cols = TARGET[1:]
    o = old.select("user_id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("o_here"))
    n = new.select("user_id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("n_here"))
    j = o.join(n, "user_id", "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in sorted(cols)
    ]))
    change = (
        F.when(F.col("o_here").isNull(), F.lit("added"))
        .when(F.col("n_here").isNull(), F.lit("removed"))
        .when(F.size(differing) > 0, F.lit("changed"))
    )
    out = j.select("user_id", change.alias("change"), differing.alias("_diff"))
    return out.where(F.col("change").isNotNull()).select(
        "user_id", "change",
        F.when(F.col("change") == "changed", F.col("_diff")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def deleted_users(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Users whose row was deleted and who are not live at the end."""
    lives = A.effects(snapshot, changes).groupBy("user_id").agg(
        F.max(F.col("took_effect") & (F.col("op") == spec.OP_DELETE)).alias("deleted"),
        F.max_by("live_after", "arrival").alias("live"),
    )
    return lives.where(F.col("deleted") & ~F.col("live")).select("user_id")


def corrections(stored: DataFrame, right: DataFrame) -> DataFrame:
    """What to insert, update and delete in ``stored`` to get ``right``; a row to delete has only its key."""
    columns = spec.TARGET_COLUMNS[1:]
    old = stored.select("user_id", F.struct(*columns).alias("old"))
    both = old.join(right.select("user_id", F.struct(*columns).alias("new")), "user_id", "full_outer")
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("user_id", action.alias("action"), *[f"new.{c}" for c in columns])
