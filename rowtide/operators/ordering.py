"""Order within a key: positions, event-time reordering, batches and disorder audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions.envelope import batch_of
from rowtide.plans.keyed_scan import key_total, keyed_scan, keyed_scan_in_order, max_before, sum_before

def _one():
    return F.lit(1).cast("long")


def key_ordered(events: DataFrame) -> DataFrame:
    """Each keyed event with its 1-based place among the key's events by arrival."""
    keyed = events.where(F.col("user_id").isNotNull()).select("arrival", "user_id", "op")
    ranked = keyed_scan(
        keyed, ["user_id"], ["arrival"], "arrival",
        [sum_before("_before", _one()), key_total("key_events", _one())],
    )
    return ranked.select(
        "arrival", "user_id", "op",
        (F.col("_before") + 1).cast("bigint").alias("key_rank"),
        F.col("key_events").cast("bigint").alias("key_events"),
    )


def order_by_event_time(valid: DataFrame) -> DataFrame:
    """Valid events with their rank by arrival and by event time (ties by arrival)."""
    rows = valid.select("arrival", "user_id", "event_ts")
    by_arrival = keyed_scan(rows, ["user_id"], ["arrival"], "arrival", [sum_before("_ar", _one())])
    by_time = keyed_scan_in_order(by_arrival, ["user_id"], ["event_ts", "arrival"], [sum_before("_tr", _one())])
    return by_time.select(
        "arrival", "user_id", "event_ts",
        (F.col("_ar") + 1).cast("bigint").alias("arrival_rank"),
        (F.col("_tr") + 1).cast("bigint").alias("time_rank"),
        (F.col("_ar") != F.col("_tr")).alias("moved"),
    )


def with_batch(df: DataFrame) -> DataFrame:
    """Add ``batch_id``: whole minutes from the epoch to the record's append time."""
    return df.withColumn("batch_id", batch_of(F.col("log_ts")))


def split_single_multi(valid: DataFrame) -> DataFrame:
    """Each valid event tagged single or multi by how many events its key has in its batch."""
    rows = with_batch(valid).select("arrival", "batch_id", "user_id")
    sizes = rows.groupBy("batch_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return rows.join(sizes, ["batch_id", "user_id"]).select(
        "arrival", "batch_id", "user_id",
        F.when(F.col("_n") == 1, F.lit("single")).otherwise(F.lit("multi")).alias("grp"),
    )


def audit_order(valid: DataFrame) -> DataFrame:
    """Events older than an earlier-arriving event of the same key in the same batch."""
    rows = with_batch(valid).select("arrival", "batch_id", "user_id", "event_ts")
    scanned = keyed_scan(
        rows, ["user_id", "batch_id"], ["arrival"], "arrival", [max_before("newest_before", F.col("event_ts"))]
    )
    return scanned.where(F.col("event_ts") < F.col("newest_before")).select(
        "batch_id", "arrival", "user_id", "event_ts", "newest_before"
    )


def audit_out_of_order(valid: DataFrame) -> DataFrame:
    """Events older than an earlier-arriving event of the same key anywhere in the log."""
    rows = valid.select("arrival", "user_id", "op", "event_ts")
    scanned = keyed_scan(rows, ["user_id"], ["arrival"], "arrival", [max_before("newest_before", F.col("event_ts"))])
    return scanned.where(F.col("event_ts") < F.col("newest_before")).select(
        "arrival", "user_id", "op", "event_ts", "newest_before",
        (F.col("newest_before") - F.col("event_ts")).alias("behind_ms"),
    )


def late_events(valid: DataFrame, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """Events behind the stream's watermark: the newest earlier event time minus the delay.

    The watermark runs over the whole stream, so the scan has no key and is
    chunked by arrival; the carry between chunks is one row per chunk.
    """
    rows = valid.select("arrival", "user_id", "op", "event_ts")
    scanned = keyed_scan(rows, [], ["arrival"], "arrival", [max_before("_newest", F.col("event_ts"))])
    wm = F.col("_newest") - F.lit(delay_ms)
    return scanned.withColumn("watermark_ms", wm).where(F.col("event_ts") < F.col("watermark_ms")).select(
        "arrival", "user_id", "op", "event_ts", "watermark_ms",
        (F.col("watermark_ms") - F.col("event_ts")).alias("lateness_ms"),
    )


def on_time_events(valid: DataFrame, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """Valid events that are not behind the watermark."""
    rows = valid.select("arrival", "user_id", "op", "event_ts")
    scanned = keyed_scan(rows, [], ["arrival"], "arrival", [max_before("_newest", F.col("event_ts"))])
    late = F.col("event_ts") < (F.col("_newest") - F.lit(delay_ms))
    return scanned.where(~F.coalesce(late, F.lit(False))).drop("_newest")


def op_counts_per_minute(valid: DataFrame, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """Valid on-time events counted per (event-time minute, op), with distinct keys."""
    kept = on_time_events(valid, delay_ms).withColumn(
        "window_start", F.timestamp_millis(F.floor(F.col("event_ts") / 60000) * 60000)
    )
    return kept.groupBy("window_start", "op").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("keys")
    )


def compare_op_counts(streamed: DataFrame, valid: DataFrame, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """What a stream counted per minute and op, beside the on-time and all valid events.

    ``streamed`` has the windows that the stream emitted. Only windows that were
    final when the stream ended are returned.
    """
    minute = F.timestamp_millis(F.floor(F.col("event_ts") / 60000) * 60000)
    every = valid.groupBy(minute.alias("window_start"), "op").agg(F.count(F.lit(1)).alias("valid_events"))
    newest = valid.agg(F.max("event_ts").alias("newest"))
    final = every.join(F.broadcast(newest), F.unix_millis("window_start") + 60000 <= F.col("newest") - delay_ms).drop("newest")
    on_time = op_counts_per_minute(valid, delay_ms).select("window_start", "op", F.col("events").alias("record_events"))
    counted = streamed.select("window_start", "op", "events")
    joined = final.join(on_time, ["window_start", "op"], "left").join(counted, ["window_start", "op"], "left")
    return joined.select("window_start", "op", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "record_events")], "valid_events")
