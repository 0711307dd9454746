"""Applying change events to the user table, per key, in order.

The rules (per key, in order; the key starts live when it is in the table):

* ``c`` on an absent key inserts a row; on a live key it is a conflict and
  changes nothing (the first row stays);
* ``u`` on a live key overwrites name, tag and modified time, keeping the
  creation time; on an absent key it does nothing;
* ``d`` on a live key removes the row; on an absent key it does nothing.

No loop is needed. After any ``c`` the key is live and after any ``d`` it is
absent, whether or not the event took effect, and ``u`` never changes
liveness. So a key is live before an event exactly when its last earlier
``c`` or ``d`` was a ``c`` (or, with none, when it started live). That is one
running "last non-null value" per key, computed by ``keyed_scan`` so that a
hot key is split across tasks. The final table is then an aggregation per key
(partial aggregation keeps hot keys cheap) and one full outer join with the
starting table. Untouched rows pass through the join unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions import envelope as E
from rowtide.plans.keyed_scan import (
    DEFAULT_CHUNK_ROWS,
    DEFAULT_HOT_ROWS,
    find_hot_keys,
    in_next_row,
    keyed_scan,
    keyed_scan_in_order,
    last_before,
    sum_before,
)
from rowtide.plans.sequence import with_sequence

ARRIVAL = ("arrival",)
SNAPSHOT_OP = "s"  # marks a starting-table row fed into the scan as the key's first event

C, U, D = spec.OP_CREATE, spec.OP_UPDATE, spec.OP_DELETE


class ConflictError(ValueError):
    """Raised when a create meets a live key and conflicts are set to fail."""


def change_rows(valid: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Valid events reduced to what the apply needs; image times become timestamps. ``fields`` go along."""
    log_ts = F.col("log_ts") if "log_ts" in valid.columns else F.lit(None).cast("timestamp").alias("log_ts")
    return valid.select(
        "arrival",
        "user_id",
        "op",
        "name",
        "event_ts",
        log_ts,
        E.tag(F.col("user_id")).alias("enriched_data"),
        E.millis_to_timestamp(F.coalesce("created_ms", "event_ts")).alias("created_at"),
        E.millis_to_timestamp(F.coalesce("modified_ms", "event_ts")).alias("modified_at"),
        *fields,
    )


def last_cd_before(
    changes: DataFrame,
    order: Sequence[str] = ARRIVAL,
    seq: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``last_cd``: the op of the key's last earlier ``c`` or ``d`` (or snapshot mark)."""
    marks = F.when(F.col("op").isin(spec.OP_CREATE, spec.OP_DELETE, SNAPSHOT_OP), F.col("op"))
    values = [last_before("last_cd", marks)]
    if seq is None and tuple(order) != ARRIVAL:
        return keyed_scan_in_order(changes, ["user_id"], list(order), values, hot_rows=hot_rows, chunk_rows=chunk_rows)
    return keyed_scan(
        changes, ["user_id"], list(order), seq or "arrival", values, hot_rows=hot_rows, chunk_rows=chunk_rows,
    )


def _took_effect(live_before: Column) -> Column:
    op = F.col("op")
    return ((op == C) & ~live_before) | (op.isin(spec.OP_UPDATE, spec.OP_DELETE) & live_before)


def _struct_max(cond: Column, order: Sequence[str], *fields: Column) -> Column:
    return F.max(F.when(cond, F.struct(*[F.col(c) for c in order], *fields)))


def net_per_key(scanned: DataFrame, order: Sequence[str] = ARRIVAL, fields: Sequence[str] = ()) -> DataFrame:
    """Per key: the outcome of its events for both possible starting states.

    Whether an event took effect depends on the starting state only until the
    key's first ``c`` or ``d``; both variants are aggregated here, and the join
    with the starting table picks one.
    """
    op = F.col("op")
    known = F.col("last_cd").isNotNull()
    live_known = F.col("last_cd") == C
    aggs = [
        F.count(F.lit(1)).alias("events"),
        _struct_max(op.isin(spec.OP_CREATE, spec.OP_DELETE), order, op.alias("op")).getField("op").alias("last_cd_op"),
    ]
    for variant, start_live in (("absent", F.lit(False)), ("live", F.lit(True))):
        live_before = F.when(known, live_known).otherwise(start_live)
        eff = _took_effect(live_before)
        aggs += [
            F.sum(eff.cast("long")).alias(f"effective_{variant}"),
            _struct_max(eff & (op == C), order, F.col("created_at").alias("created_at")).alias(f"create_{variant}"),
            _struct_max(
                eff & op.isin(spec.OP_CREATE, spec.OP_UPDATE), order,
                F.col("name").alias("name"), F.col("modified_at").alias("modified_at"), *map(F.col, fields),
            ).alias(f"write_{variant}"),
            F.max((eff & (op == C)).cast("int")).alias(f"any_create_{variant}"),
        ]
    return scanned.groupBy("user_id").agg(*aggs)


def merge_snapshot(snapshot: DataFrame, net: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Join per-key outcomes with the starting table: every resulting row and its fate.

    Columns: the target columns, ``live_start``, ``live_end``, ``events`` and
    ``effective`` (null events for untouched keys).
    """
    s = snapshot.select(
        "user_id",
        F.col("name").alias("s_name"),
        F.col("enriched_data").alias("s_enriched"),
        F.col("created_timestamp").alias("s_created"),
        F.col("last_modified_timestamp").alias("s_modified"),
        *[F.col(f).alias(f"s_{f}") for f in fields],
        F.lit(True).alias("live_start"),
    )
    j = s.join(net, "user_id", "full_outer")
    live_start = F.coalesce(F.col("live_start"), F.lit(False))

    def pick(name: str) -> Column:
        return F.when(live_start, F.col(f"{name}_live")).otherwise(F.col(f"{name}_absent"))

    create, write = pick("create"), pick("write")
    live_end = F.when(F.col("last_cd_op").isNull(), live_start).otherwise(F.col("last_cd_op") == C)
    return j.select(
        "user_id",
        F.when(write.isNotNull(), write.getField("name")).otherwise(F.col("s_name")).alias("name"),
        F.when(write.isNotNull(), E.tag(F.col("user_id"))).otherwise(F.col("s_enriched")).alias("enriched_data"),
        F.when(create.isNotNull(), create.getField("created_at"))
        .otherwise(F.col("s_created")).alias("created_timestamp"),
        F.when(write.isNotNull(), write.getField("modified_at"))
        .otherwise(F.col("s_modified")).alias("last_modified_timestamp"),
        *[F.when(write.isNotNull(), write.getField(f)).otherwise(F.col(f"s_{f}")).alias(f) for f in fields],
        live_start.alias("live_start"),
        live_end.alias("live_end"),
        F.col("events"),
        pick("effective").alias("effective"),
    )


def changed_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The keys of ``table`` that ``changes`` change: the row each is left with, or ``gone``.

    Only the rows of touched keys are read from the table and shuffled. A gone
    row holds nothing but its key.
    """
    rows = changes.select(*CHANGE_COLUMNS)
    found = table.join(rows.select("user_id").distinct(), "user_id", "left_semi")
    merged = merge_snapshot(found, net_per_key(last_cd_before(rows)))
    changed = merged.where((F.col("effective") > 0) & (F.col("live_start") | F.col("live_end")))
    return changed.select(
        "user_id",
        *[F.when(F.col("live_end"), F.col(c)).alias(c) for c in spec.TARGET_COLUMNS[1:]],
        (~F.col("live_end")).alias("gone"),
    )


def rebuilt_rows(start: DataFrame, changes: DataFrame, keys: DataFrame) -> DataFrame:
    """What all ``changes`` to ``start`` leave for the given keys: the row, or ``gone``."""
    wanted = keys.select("user_id")
    rows = apply_changes(start.join(wanted, "user_id", "left_semi"), changes.join(wanted, "user_id", "left_semi"))
    found = wanted.join(rows, "user_id", "left")
    return found.select(*spec.TARGET_COLUMNS, F.col("enriched_data").isNull().alias("gone"))


def target_rows(merged: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    return merged.where(F.col("live_end")).select(*spec.TARGET_COLUMNS, *fields)


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    order: Sequence[str] = ARRIVAL,
    on_conflict: str = "ignore",
    seq: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    fields: Sequence[str] = (),
) -> DataFrame:
    """The table after applying ``changes`` (valid change rows) to ``snapshot``.

    ``order`` lists the columns that order a key's events (arrival by
    default). With ``on_conflict='fail'`` a create on a live key raises
    ``ConflictError`` (this runs the per-event classification once as a check).
    ``fields`` are further columns of both inputs that creates and updates
    overwrite like the name.
    """
    if on_conflict not in ("ignore", "fail"):
        raise ValueError("on_conflict must be 'ignore' or 'fail'")
    rows = changes.select(*CHANGE_COLUMNS, *fields, *[c for c in order if c not in CHANGE_COLUMNS])
    if on_conflict == "fail":
        conflicts = effects(snapshot, rows, order, seq, hot_rows, chunk_rows).where(
            (F.col("op") == C) & F.col("live_before")
        )
        hit = conflicts.select("user_id", "arrival").limit(1).collect()
        if hit:
            raise ConflictError(f"create on live key {hit[0]['user_id']!r} at arrival {hit[0]['arrival']}")
    scanned = last_cd_before(rows, order, seq, hot_rows, chunk_rows)
    return target_rows(merge_snapshot(snapshot, net_per_key(scanned, order, fields), fields), fields)


CHANGE_COLUMNS = (
    "arrival", "user_id", "op", "name", "enriched_data", "created_at", "modified_at", "event_ts", "log_ts",
)


def snapshot_marks(snapshot: DataFrame) -> DataFrame:
    """Starting-table rows as first events of their keys (arrival 0, op ``s``)."""
    return snapshot.select(
        F.lit(0).cast("bigint").alias("arrival"),
        "user_id",
        F.lit(SNAPSHOT_OP).alias("op"),
        "name",
        "enriched_data",
        F.col("created_timestamp").alias("created_at"),
        F.col("last_modified_timestamp").alias("modified_at"),
        F.lit(None).cast("bigint").alias("event_ts"),
        F.lit(None).cast("timestamp").alias("log_ts"),
    )


def effects(
    snapshot: DataFrame,
    changes: DataFrame,
    order: Sequence[str] = ARRIVAL,
    seq: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_marks: bool = False,
) -> DataFrame:
    return effects_and_hot_keys(snapshot, changes, order, seq, hot_rows, chunk_rows, keep_marks)[0]


def effects_and_hot_keys(
    snapshot: DataFrame,
    changes: DataFrame,
    order: Sequence[str] = ARRIVAL,
    seq: str | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    keep_marks: bool = False,
):
    """Every change with the key's state around it.

    Added columns: ``started_live`` (key in the starting table),
    ``live_before``, ``took_effect``, ``live_after``. Starting-table rows enter
    the scan as marks ordered before all changes; ``keep_marks`` keeps them in
    the output (op ``s``), with ``_mark_first``, by which they are sorted first.
    """
    order = list(order)
    marks = snapshot_marks(snapshot)
    extra = [c for c in order if c not in CHANGE_COLUMNS]
    for c in extra:
        marks = marks.withColumn(c, F.lit(None).cast(changes.schema[c].dataType))
    both = changes.select(*CHANGE_COLUMNS, *extra).unionByName(marks)
    both = both.withColumn("_is_mark", (F.col("op") == SNAPSHOT_OP).cast("int"))
    scan_order = ["_mark_first", *order]
    both = both.withColumn("_mark_first", 1 - F.col("_is_mark"))
    if seq is None and tuple(order) == ARRIVAL:
        seq = "arrival"
    hot = find_hot_keys(both, ["user_id"], hot_rows)
    if hot is not None and seq is None:
        both = with_sequence(both, ["user_id", *scan_order], "_order_seq")
        seq = "_order_seq"
    scanned = keyed_scan(
        both, ["user_id"], scan_order, seq,
        [
            last_before("last_cd", F.when(F.col("op").isin(spec.OP_CREATE, spec.OP_DELETE, SNAPSHOT_OP), F.col("op"))),
            last_before("_started", F.when(F.col("_is_mark") == 1, F.lit(True))),
        ],
        chunk_rows=chunk_rows, hot_keys=hot, detect=False,
    )
    live_before = F.coalesce(F.col("last_cd").isin(spec.OP_CREATE, SNAPSHOT_OP), F.lit(False))
    out = (
        scanned.withColumn("started_live", F.coalesce(F.col("_started"), F.col("_is_mark") == 1))
        .withColumn("live_before", live_before)
        .withColumn("took_effect", F.when(F.col("_is_mark") == 1, F.lit(True)).otherwise(_took_effect(live_before)))
        .withColumn(
            "live_after",
            F.when(F.col("op").isin(spec.OP_CREATE, SNAPSHOT_OP), F.lit(True))
            .when(F.col("op") == D, F.lit(False))
            .otherwise(F.col("live_before")),
        )
    )
    if not keep_marks:
        out = out.where(F.col("_is_mark") == 0).drop("_mark_first")
    return out.drop("_started"), hot


def second_pass(
    scanned: DataFrame,
    order: Sequence[str],
    values,
    hot_keys: DataFrame | None,
    seq: str = "arrival",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Another running scan over classified events (marks first), e.g. over effective events only.

    ``hot_keys`` are those the first scan found, so the chunks stay the same. The
    rows keep the order of the first scan and are not sorted again.
    """
    out = keyed_scan(scanned, ["user_id"], ["_mark_first", *order], seq, values, chunk_rows=chunk_rows,
                     hot_keys=hot_keys, detect=False)
    return out.drop("_mark_first")


def apply_inserts(snapshot: DataFrame, changes: DataFrame, on_conflict: str = "ignore") -> DataFrame:
    """The table after only the creates: each key's first create inserts unless the key exists.

    Output: every starting row plus the inserted rows, with ``inserted``. The
    first create per key is found by aggregation (map-side combined), so a hot
    key costs one row per task in the shuffle. With ``on_conflict='fail'`` a
    conflicting create raises ``ConflictError``; ``insert_conflicts`` lists them.
    """
    creates = changes.where(F.col("op") == C)
    first = creates.groupBy("user_id").agg(
        F.min(F.struct("arrival", "name", "enriched_data", "created_at", "modified_at")).alias("f")
    )
    fresh = first.join(snapshot.select("user_id"), "user_id", "left_anti")
    if on_conflict == "fail":
        hit = insert_conflicts(snapshot, changes).limit(1).collect()
        if hit:
            raise ConflictError(f"create on existing key {hit[0]['user_id']!r}")
    new_rows = fresh.select(
        "user_id", "f.name", "f.enriched_data",
        F.col("f.created_at").alias("created_timestamp"), F.col("f.modified_at").alias("last_modified_timestamp"),
        F.lit(True).alias("inserted"),
    )
    return snapshot.select(*spec.TARGET_COLUMNS, F.lit(False).alias("inserted")).unionByName(new_rows)


def insert_conflicts(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Creates that the table rejects: on a starting key, or after an earlier create of the key."""
    creates = changes.where(F.col("op") == C).select("arrival", "user_id", "name")
    first = creates.groupBy("user_id").agg(F.min("arrival").alias("_first"))
    s = snapshot.select("user_id", F.lit(True).alias("_existing"))
    j = creates.join(first, "user_id").join(s, "user_id", "left")
    return j.where(F.col("_existing").isNotNull() | (F.col("arrival") > F.col("_first"))).select(
        "arrival", "user_id", "name"
    )


def apply_updates(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after only the updates: the last update of each existing key wins; creation time stays."""
    last = changes.where(F.col("op") == U).groupBy("user_id").agg(
        F.max(F.struct("arrival", "name", "modified_at")).alias("l")
    )
    j = snapshot.select(*spec.TARGET_COLUMNS).join(last, "user_id", "left")
    hit = F.col("l").isNotNull()
    return j.select(
        "user_id",
        F.when(hit, F.col("l.name")).otherwise(F.col("name")).alias("name"),
        F.when(hit, E.tag(F.col("user_id"))).otherwise(F.col("enriched_data")).alias("enriched_data"),
        "created_timestamp",
        F.when(hit, F.col("l.modified_at")).otherwise(F.col("last_modified_timestamp")).alias("last_modified_timestamp"),
        hit.alias("updated"),
    )


def apply_deletes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The table after only the deletes: rows whose key has a valid delete are removed."""
    gone = changes.where(F.col("op") == D).select("user_id").distinct()
    return snapshot.select(*spec.TARGET_COLUMNS).join(gone, "user_id", "left_anti")


BATCH_TIME_ORDER = ("batch_id", "event_ts", "arrival")
EVENT_TIME_ORDER = ("event_ts", "arrival")


def apply_in_event_time_order(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply with each key's events ordered by event time (ties by arrival) over the whole log."""
    return apply_changes(snapshot, changes, order=EVENT_TIME_ORDER)


def bulk_apply(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply batch after batch (``batch_id`` order), each key's events in a batch by event time.

    Keys with one event in a batch and keys with several are handled by the
    same ordered scan; the split matters only for how a store is written.
    """
    if "batch_id" not in changes.columns:
        changes = changes.withColumn("batch_id", E.batch_of(F.col("log_ts")))
    return apply_changes(snapshot, changes, order=BATCH_TIME_ORDER)


def state_as_of(snapshot: DataFrame, changes: DataFrame, as_of) -> DataFrame:
    """The table as it stood at append time ``as_of``: only events appended before it apply."""
    return apply_changes(snapshot, changes.where(F.col("log_ts") < E.utc_moment(as_of)))


__all__ = [
    "apply_changes",
    "change_rows",
    "effects",
    "in_next_row",
    "last_before",
    "merge_snapshot",
    "net_per_key",
    "second_pass",
    "sum_before",
    "target_rows",
]
