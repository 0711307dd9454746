"""Streams over a landing folder of change files: publish each line once, or apply each file once.

The file source's checkpoint records which files each micro-batch took, so a
restarted query never takes a processed file again. Each file is read whole
and split into lines inside the batch, which keeps exact line numbers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide import spec
from rowtide.operators import decode as D
from rowtide.operators import publish as P
from rowtide.sinks.table_store import TableStore, _read
from rowtide.sinks.topic import RECORD_COLUMNS
from rowtide.sources.change_files import scan_change_files, split_lines
from rowtide.streaming.apply_stream import BatchApplier, _query_id

FILE_ERROR_COLUMNS = ("file_path", "line_no", "error_reason", "line")

TOPIC_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("end_offset", T.LongType()),
])


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, packed: bool = False) -> DataFrame:
    """Files landing under ``folder`` as (file_path, text) rows, one per file.

    With ``packed`` they land many at a time, in Parquet files with such rows: a
    stream that lists, notes and opens every small file by itself spends its time on that.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if packed:
        return reader.schema("file_path string, text string").parquet(folder)
    files = reader.option("wholetext", "true").text(folder)
    return files.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))


def lines_of(files: DataFrame, file_name=None, kept: list | None = None) -> DataFrame:
    """Kept, cleaned lines of a batch of files with their keys, numbered in file-path then line order."""
    if file_name is not None:
        files = files.withColumn("file_path", file_name(F.col("file_path")))
    return scan_change_files(split_lines(files), prepare=P.keyed_lines, kept=kept)


def file_events(files: DataFrame, file_name=None, kept: list | None = None) -> DataFrame:
    if file_name is not None:
        files = files.withColumn("file_path", file_name(F.col("file_path")))
    return scan_change_files(split_lines(files), prepare=lambda df: D.decode_events(df, value="line"), kept=kept)


def apply_files_stream(files: DataFrame, store: TableStore, checkpoint: str, trigger: dict | None = None,
                       file_name=None):
    """Continuously apply landing files to ``store``, each file once, one version per batch."""
    trigger = trigger or {"processingTime": spec.TRIGGER_INTERVAL}
    applier = BatchApplier(store, checkpoint, prepare=lambda b, kept: file_events(b, file_name, kept),
                           error_columns=FILE_ERROR_COLUMNS)
    return files.writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint).trigger(**trigger).start()


class TopicPublisher:
    """``foreachBatch`` function publishing a batch of landing files to a Parquet topic folder.

    A batch is written to its own folder and then recorded in a ledger with
    the end offset of each partition it wrote to. Offsets continue from the
    recorded ends, so a batch that stopped before its record takes the same
    offsets again; a rerun of a recorded batch publishes nothing.
    """

    def __init__(self, root: str, checkpoint: str, partitions: int = spec.TOPIC_PARTITIONS, file_name=None):
        self.root = root.rstrip("/")
        self.checkpoint = checkpoint
        self.partitions = partitions
        self.file_name = file_name

    def topic(self, spark: SparkSession) -> DataFrame:
        return _read(spark, f"{self.root}/topic", TOPIC_SCHEMA)

    def rejects(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()), T.StructField("reject_reason", T.StringType()),
        ])
        return _read(spark, f"{self.root}/rejects", schema)

    def ledger(self, spark: SparkSession, where: str = "") -> DataFrame:
        return _read(spark, f"{self.root}/ledger/{where}", LEDGER_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        qid = _query_id(spark, self.checkpoint)
        where = f"query={qid}/batch={batch_id}"
        if not self.ledger(spark, where).isEmpty():
            return
        kept: list = []
        lines = lines_of(batch, self.file_name, kept).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not lines.limit(1).collect():
                return
            ends = self.ledger(spark).groupBy("log_partition").agg(F.max("end_offset").alias("_base"))
            records = P.publish_records(lines, self.partitions).join(F.broadcast(ends), "log_partition", "left")
            records = records.withColumn("log_offset", F.col("log_offset") + F.coalesce("_base", F.lit(0)))
            records.select(*RECORD_COLUMNS).repartition("log_partition").sortWithinPartitions(
                "log_partition", "log_offset").write.mode("overwrite").parquet(f"{self.root}/topic/{where}")
            P.rejected_lines(lines).write.mode("overwrite").parquet(f"{self.root}/rejects/{where}")
            written = _read(spark, f"{self.root}/topic/{where}", TOPIC_SCHEMA)
            written.groupBy("log_partition").agg((F.max("log_offset") + 1).alias("end_offset")).coalesce(1).write.mode(
                "overwrite").parquet(f"{self.root}/ledger/{where}")
        finally:
            lines.unpersist()
            for frame in kept:
                frame.unpersist()


def publish_files_stream(files: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                         partitions: int = spec.TOPIC_PARTITIONS, file_name=None):
    """Continuously publish landing files to the topic folder under ``root``; returns (query, publisher)."""
    trigger = trigger or {"processingTime": spec.TRIGGER_INTERVAL}
    publisher = TopicPublisher(root, checkpoint, partitions, file_name)
    q = files.writeStream.foreachBatch(publisher).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    return q, publisher
