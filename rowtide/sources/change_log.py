"""The change topic: one row per log record, with an explicit arrival sequence.

A topic keeps order only within a partition, and an exported copy of it may
hold the same record twice. ``scan_change_log`` keeps each record
``(log_partition, log_offset)`` once and numbers the records 1, 2, ... by
append time, then partition, then offset: the order the job applies them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.plans.sequence import with_sequence

RECORD_COLUMNS = ("log_partition", "log_offset", "log_ts", "record_key", "value")
ARRIVAL_ORDER = ("log_ts", "log_partition", "log_offset")


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """Records of an exported change log stored as Parquet."""
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Records of a Kafka topic from its earliest offset, in the change-log columns."""
    return topic_records(_from_earliest(spark.read, bootstrap_servers, topic).load())


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The same records as a stream, which goes on with those that arrive later."""
    return topic_records(_from_earliest(spark.readStream, bootstrap_servers, topic).load())


def _from_earliest(reader, bootstrap_servers: str, topic: str):
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )


def topic_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the change-log columns."""
    return raw.select(
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
    )


def scan_change_log(records: DataFrame, prepare=None, kept: list | None = None) -> DataFrame:
    """Each distinct record once, with ``arrival``: its 1-based rank in append order.

    Copies of a record are equal on ``(log_partition, log_offset)`` and hence on
    ``log_ts``, so one range shuffle on the arrival order both removes them and
    numbers the records. ``prepare`` (a decode, say) runs once per distinct
    record before the rows are kept.
    """
    return with_sequence(
        records.select(*RECORD_COLUMNS), ARRIVAL_ORDER, "arrival", distinct=True, prepare=prepare, kept=kept
    )
