"""Streaming monitors over the change topic.

``op_counts_stream`` declares the stream's 5 seconds of event-time disorder
with a watermark and counts valid changes per one-minute event-time window
and op, emitting each window once, when the watermark has passed it (append
mode). Spark advances the watermark between micro-batches, so which rows
count as late depends on batch boundaries; the batch report
``rowtide.operators.ordering.op_counts_per_minute`` applies the per-record
definition exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.operators import decode as D


def with_event_time(events: DataFrame, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """Valid events with ``event_time`` and a watermark of ``delay_ms`` declared on it."""
    timed = D.valid_events(events).withColumn("event_time", F.timestamp_millis("event_ts"))
    return timed.withWatermark("event_time", f"{delay_ms // 1000} seconds")


def by_minute(events: DataFrame, *counts: Column, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """``counts`` over the valid events of each event-time minute and op, emitted once the minute is final."""
    windows = with_event_time(events, delay_ms).groupBy(F.window("event_time", "1 minute").alias("w"), "op").agg(*counts)
    return windows.select(F.col("w.start").alias("window_start"), *windows.columns[1:])


def count_ops(events: DataFrame, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """A streaming DataFrame of (window_start, op, events) from a stream of decoded events."""
    return by_minute(events, F.count(F.lit(1)).alias("events"), delay_ms=delay_ms)


def op_counts_stream(records: DataFrame, delay_ms: int = spec.WATERMARK_DELAY_MS) -> DataFrame:
    """A streaming DataFrame of (window_start, op, events, keys) per final one-minute window of the topic."""
    keys = F.approx_count_distinct("user_id", 0.01).alias("keys")
    return by_minute(D.decode_events(records), F.count(F.lit(1)).alias("events"), keys, delay_ms=delay_ms)
