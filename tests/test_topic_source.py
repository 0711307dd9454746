"""Topic records in the change-log columns. The rows are made up for the test."""

import datetime as dt

from rowtide.sources.change_log import RECORD_COLUMNS, topic_records


def test_topic_rows_take_the_change_log_columns(spark):
    at = dt.datetime(2026, 3, 1, 12)
    raw = spark.createDataFrame(
        [(bytearray("ké".encode()), bytearray(b"{}"), "users", 3, 7, at, 0), (None, None, "users", 0, 8, at, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    found = topic_records(raw)
    assert tuple(found.columns) == RECORD_COLUMNS
    assert [tuple(r) for r in found.collect()] == [(3, 7, at, "ké", "{}"), (0, 8, at, None, None)]
