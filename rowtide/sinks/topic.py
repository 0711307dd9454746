"""Writing published change records to the change topic.

With ``bootstrap_servers`` the records go to Kafka with acknowledgement from
all replicas and an idempotent producer; each topic partition is written by
one task in offset order, so a key's records keep their order. Without it the
topic is a Parquet folder partitioned by ``log_partition`` (for tests and for
replaying a topic from storage).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("file_path", "line_no", "record_key", "value", "log_partition", "log_offset")


def create_topic(spark: SparkSession, path: str, partitions: int) -> None:
    """Make an empty topic folder that knows its number of partitions."""
    spark.range(1).select(F.lit(partitions).alias("partitions")).coalesce(1).write.json(f"{path}/_topic")


def topic_partitions(spark: SparkSession, path: str | None = None, bootstrap_servers: str | None = None, topic: str | None = None) -> int:
    """The number of partitions of a topic folder, or of a Kafka topic by what its broker says."""
    if not bootstrap_servers:
        return spark.read.json(f"{path}/_topic").first()["partitions"]
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.Properties()
    settings.setProperty("bootstrap.servers", bootstrap_servers)
    client = jvm.org.apache.kafka.clients.admin.Admin.create(settings)
    try:
        return client.describeTopics(jvm.java.util.List.of(topic)).allTopicNames().get().get(topic).partitions().size()
    finally:
        client.close()


def write_topic(records: DataFrame, path: str | None = None, bootstrap_servers: str | None = None,
                topic: str | None = None, mode: str = "append", columns: Sequence[str] = RECORD_COLUMNS) -> None:
    """Write records in offset order. A failed send fails the job; Spark tries a task again before that."""
    if bootstrap_servers:
        # One task for each partition: a producer keeps the order only of what it sends itself.
        ordered = records.repartition("log_partition").sortWithinPartitions("log_partition", "log_offset")
        (
            ordered.select(
                F.col("record_key").alias("key"), "value", F.col("log_partition").alias("partition"),
                F.array(F.struct(F.lit("seq").alias("key"),
                                 F.col("log_offset").cast("string").cast("binary").alias("value"))).alias("headers"),
            )
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .option("includeHeaders", "true")
            .save()
        )
        return
    # Files hold their offsets, so a partition may be written by many tasks.
    ordered = records.repartitionByRange("log_partition", "log_offset").sortWithinPartitions("log_partition", "log_offset")
    ordered.select(*columns).write.mode(mode).partitionBy("log_partition").parquet(path)


def read_topic_folder(spark: SparkSession, path: str, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    return spark.read.parquet(path).select(*columns)
