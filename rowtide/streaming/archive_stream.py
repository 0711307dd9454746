"""Streaming copy of the raw topic into its dated archive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowtide import spec
from rowtide.sinks.archive import TopicArchive
from rowtide.streaming.apply_stream import _query_id


def stream_archive(records: DataFrame, archive: TopicArchive, checkpoint: str, trigger: dict | None = None):
    """Start archiving ``records``, a stream of the topic from its earliest offset; returns the StreamingQuery."""

    def write(batch: DataFrame, batch_id: int) -> None:
        archive.append(batch, _query_id(batch.sparkSession, checkpoint), batch_id)

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": spec.TRIGGER_INTERVAL}))
        .start()
    )
