"""Monitoring the change stream: per-batch counts, partition skew, hot keys, delivery lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions.envelope import batch_of, utc_hour

def _one():
    return F.lit(1).cast("long")


def batch_metrics(events: DataFrame) -> DataFrame:
    """Per one-minute batch of append time: records, valid and invalid events, ops and keys."""
    valid = F.col("error_reason").isNull()
    b = events.withColumn("batch_id", batch_of(F.col("log_ts")))
    return b.groupBy("batch_id").agg(
        F.count(_one()).alias("records"),
        F.sum(valid.cast("long")).alias("valid"),
        F.sum((~valid).cast("long")).alias("invalid"),
        F.sum((valid & (F.col("op") == spec.OP_CREATE)).cast("long")).alias("creates"),
        F.sum((valid & (F.col("op") == spec.OP_UPDATE)).cast("long")).alias("updates"),
        F.sum((valid & (F.col("op") == spec.OP_DELETE)).cast("long")).alias("deletes"),
        F.countDistinct(F.when(valid, F.col("user_id"))).alias("keys"),
    ).select(
        "batch_id", F.timestamp_seconds(F.col("batch_id") * 60).alias("batch_start"),
        "records", "valid", "invalid", "creates", "updates", "deletes", "keys",
    )


def _top(counts: DataFrame, group: str, key: str, n: str) -> DataFrame:
    """Per group, the key with the largest count, ties to the smallest key."""
    best = F.min(F.struct((-F.col(n)).alias("neg"), F.col(key).alias("k")))
    return counts.groupBy(group).agg(best.alias("_best")).select(
        group, F.col("_best.k").alias("top_key"), (-F.col("_best.neg")).alias("top_key_records")
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Records per topic partition, their share, distinct and missing keys, and the top key."""
    per_key = records.groupBy("log_partition", "record_key").agg(F.count(_one()).alias("n"))
    per_part = per_key.groupBy("log_partition").agg(
        F.sum("n").alias("records"),
        F.count("record_key").alias("keys"),
        F.sum(F.when(F.col("record_key").isNull(), F.col("n")).otherwise(0)).alias("keyless"),
    )
    top = _top(per_key.where(F.col("record_key").isNotNull()), "log_partition", "record_key", "n")
    total = per_part.agg(F.sum("records")).scalar()
    return per_part.join(top, "log_partition", "left").select(
        "log_partition", "records", (F.col("records") / total).alias("share"),
        "keys", "keyless", "top_key", "top_key_records",
    )


def hot_keys(valid: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with most valid events (ties to the smaller key) and their share."""
    counts = valid.groupBy("user_id").agg(F.count(_one()).alias("events"))
    total = counts.agg(F.sum("events")).scalar()
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    # The window runs over the k rows of the top-k result only.
    return top.select(
        rank.cast("int").alias("rank"), "user_id", "events", (F.col("events") / total).alias("share")
    )


def approx_distinct_users_hourly(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per hour of append time: exact valid events and an HLL sketch estimate of distinct users.

    The DataSketches HLL sketch keeps small sets as exact coupon lists and
    switches to 2^lg_k registers (about 0.8% relative error at lg_k=14) only
    when an hour has many users; sketches merge map-side, so each task ships
    one sketch per hour.
    """
    h = valid.withColumn("hour", utc_hour(F.col("log_ts")))
    return h.groupBy("hour").agg(
        F.count(_one()).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_users"),
    )


def _lag(valid: DataFrame) -> DataFrame:
    return valid.withColumn("lag_ms", F.floor(F.unix_micros("log_ts") / 1000).cast("bigint") - F.col("event_ts"))


def approx_delivery_lag_quantiles(valid: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per partition: valid events and approximate 50th, 90th and 99th percentile delivery lag."""
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return _lag(valid).groupBy("log_partition").agg(F.count(_one()).alias("events"), q.alias("_q")).select(
        "log_partition", "events",
        F.col("_q")[0].cast("double").alias("p50_ms"),
        F.col("_q")[1].cast("double").alias("p90_ms"),
        F.col("_q")[2].cast("double").alias("p99_ms"),
    )


def delivery_lag_by_partition(valid: DataFrame) -> DataFrame:
    """Per partition, exactly: events, mean and max lag, events over a minute late and ahead of time."""
    lag = F.col("lag_ms")
    return _lag(valid).groupBy("log_partition").agg(
        F.count(_one()).alias("events"),
        F.avg(lag).alias("avg_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        F.sum((lag > 60000).cast("long")).alias("over_minute"),
        F.sum((lag < 0).cast("long")).alias("ahead"),
    )


def approx_heavy_keys(valid: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of valid events, found in one aggregation pass.

    Counts are combined map-side, so the shuffle carries at most one row per
    key and task; the counts returned are exact.
    """
    counts = valid.groupBy("user_id").agg(F.count(_one()).alias("approx_events"))
    total = counts.agg(F.sum("approx_events")).scalar()
    return counts.where(F.col("approx_events") >= total * F.lit(share)).select("user_id", "approx_events")
