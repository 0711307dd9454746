"""Publishing landing changes to the partitioned change topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions import envelope as E
from rowtide.functions.java_hash import java_string_hash, partition_for, partition_of_hash
from rowtide.plans.keyed_scan import keyed_scan, keyed_scan_in_order, sum_before

def _one():
    return F.lit(1).cast("long")


def route_by_key(keys: DataFrame, partitions: int = spec.TOPIC_PARTITIONS) -> DataFrame:
    """Each distinct key with its Java string hash and the topic partition it routes to."""
    k = keys.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return k.select(
        "user_id",
        java_string_hash(F.col("user_id")).alias("java_hash"),
        partition_for(F.col("user_id"), partitions).alias("log_partition"),
    )


def keyed_lines(lines: DataFrame, value: str = "line") -> DataFrame:
    """Lines with ``record_key`` (the producer's key: after.userId, else before.userId), ``key_hash``, ``event_ts`` and ``reject_reason``.

    A filter on these columns repeats the work behind them. So scans take this
    function as ``prepare`` and keep its result: each payload is then read once.
    """
    fields = E.with_envelope_fields(lines.select(*[F.col(c).alias(f"_in_{c}") for c in lines.columns]), f"_in_{value}")
    kinds = fields.select("*", *[E.json_type(F.col("_v"), f"$.{which}.userId").alias(f"_kind_{which}") for which in ("after", "before")])
    after, before = (F.when(F.col(f"_kind_{w}") == "STRING", F.col(f"_{w}.userId")) for w in ("after", "before"))
    keyed = kinds.withColumn("_key", F.when(F.col("_after").isNotNull(), after).otherwise(before))
    reason = F.when(F.col("_v").isNull(), F.lit(spec.MALFORMED)).when(F.col("_key").isNull(), F.lit(spec.NO_KEY))
    return keyed.select(
        *[F.col(f"_in_{c}").alias(c) for c in lines.columns if c != "record_key"],
        F.col("_key").alias("record_key"), java_string_hash(F.col("_key")).alias("key_hash"), "event_ts", reason.alias("reject_reason"),
    )


def _keyed(lines: DataFrame, value: str = "line") -> DataFrame:
    return lines if "key_hash" in lines.columns else keyed_lines(lines, value)


def publish_records(lines: DataFrame, partitions: int = spec.TOPIC_PARTITIONS) -> DataFrame:
    """Records the producer writes for kept lines in arrival order.

    One record per publishable line: its key, the line as value, the routed
    partition and the offset (0-based place in the partition by arrival). The
    offset is a running count per partition, chunked so that a hot partition
    is numbered by many tasks.
    """
    keyed = _keyed(lines).where(F.col("reject_reason").isNull())
    routed = keyed.withColumn("log_partition", partition_of_hash(F.col("key_hash"), partitions))
    numbered = keyed_scan(
        routed.select("file_path", "line_no", "arrival", "record_key", F.col("line").alias("value"), "log_partition", "event_ts"),
        ["log_partition"], ["arrival"], "arrival", [sum_before("log_offset", _one())],
    )
    return numbered.select(
        "file_path", "line_no", "record_key", "value", "log_partition",
        F.col("log_offset").cast("bigint").alias("log_offset"), "arrival", "event_ts",
    )


def repartition_records(records: DataFrame, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Log records dealt anew to ``partitions`` by their payload's key, and those that have none.

    ``records`` are numbered by arrival. All records of a key come to one
    partition and keep their order; a partition may be numbered by many tasks.
    """
    keyed = _keyed(records, "value")
    placed = keyed.where(F.col("reject_reason").isNull()).select(
        F.col("log_partition").alias("old_partition"), F.col("log_offset").alias("old_offset"), "arrival", "record_key", "value",
        partition_of_hash(F.col("key_hash"), partitions).alias("log_partition"),
    )
    moved = keyed_scan(placed, ["log_partition"], ["arrival"], "arrival", [sum_before("log_offset", _one())])
    rejected = keyed.where(F.col("reject_reason").isNotNull())
    return (
        moved.select("old_partition", "old_offset", "record_key", "value", "log_partition", F.col("log_offset").cast("bigint")),
        rejected.select("log_partition", "log_offset", "log_ts", "value", "reject_reason"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Kept lines that cannot be published, with the reason."""
    return _keyed(lines).where(F.col("reject_reason").isNotNull()).select(
        "file_path", "line_no", "line", "reject_reason"
    )


def delivery_report(published: DataFrame) -> DataFrame:
    """Per partition: records, offset range, distinct keys and the key with most records."""
    per_key = published.groupBy("log_partition", "record_key").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("record_key").alias("k")))
    top = per_key.groupBy("log_partition").agg(best.alias("_b"), F.count("record_key").alias("keys"))
    span = published.groupBy("log_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
    return span.join(top, "log_partition").select(
        "log_partition", "records", "first_offset", "last_offset", "keys", F.col("_b.k").alias("top_key")
    )


TIMED_COLUMNS = ("file_path", "line_no", "record_key", "value", "log_partition", "log_offset", "event_ts", "key_position")


def publish_in_time_order(published: DataFrame) -> DataFrame:
    """Published records with offsets in event-time order (nulls last, then arrival), and their place within their key."""
    timed = published.withColumn("_late", F.col("event_ts").isNull().cast("int"))
    order = ["_late", "event_ts", "arrival"]
    ranked = keyed_scan_in_order(timed.drop("log_offset"), ["record_key"], order, [sum_before("_before", _one())])
    placed = keyed_scan_in_order(ranked, ["log_partition"], order, [sum_before("log_offset", _one())])
    return placed.withColumn("key_position", (F.col("_before") + 1).cast("bigint")).select(*TIMED_COLUMNS)


def misrouted_records(events: DataFrame, partitions: int = spec.TOPIC_PARTITIONS) -> DataFrame:
    """Keyed records stored in another partition than the producer's routing of their key.

    Each key's order holds as long as all its records share a partition. These
    are the records that a producer with this routing would add elsewhere.
    """
    keyed = events.where(F.col("user_id").isNotNull())
    expected = partition_for(F.col("user_id"), partitions)
    return keyed.select(
        "arrival", "user_id", "log_partition", expected.alias("expected_partition"), "record_key"
    ).where(F.col("log_partition") != F.col("expected_partition"))
