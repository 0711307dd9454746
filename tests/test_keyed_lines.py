"""Keys and times are read from a payload once, when its row is scanned."""

from pyspark.sql import functions as F

from helpers import envelope, log_df, ms
from rowtide.operators import publish as P
from rowtide.sources.change_log import scan_change_log


def test_publishing_goes_by_the_columns_that_the_scan_has_kept(spark):
    lines = [("f", 1, 1, envelope("c", "b", t=5)), ("f", 2, 2, envelope("d", "b", t=3)), ("f", 3, 3, "{}"), ("f", 4, 4, "no object")]
    keyed = P.keyed_lines(spark.createDataFrame(lines, "file_path string, line_no long, arrival long, line string"))
    unread = keyed.withColumn("line", F.lit("not read again"))
    timed = P.publish_in_time_order(P.publish_records(unread)).orderBy("key_position").collect()
    assert [(r.line_no, r.record_key, r.event_ts) for r in timed] == [(2, "b", ms(3)), (1, "b", ms(5))]
    assert {r.line_no: r.reject_reason for r in P.rejected_lines(unread).collect()} == {3: "no_key", 4: "malformed"}


def test_moving_records_goes_by_the_kept_keys(spark):
    log = log_df(spark, [envelope("c", "b"), "{}"])
    unread = scan_change_log(log, prepare=lambda df: P.keyed_lines(df, "value")).withColumn("value", F.lit("not read again"))
    moved, rejected = P.repartition_records(unread, 24)
    assert [(r.old_offset, r.record_key, r.log_partition) for r in moved.collect()] == [(0, "b", 98 % 24)]
    assert [(r.log_offset, r.reject_reason) for r in rejected.collect()] == [(1, "no_key")]


def test_only_text_keys_count(spark):
    lines = [('{"after":{"userId":7},"before":{"userId":"b"}}',), ('{"after":null,"before":{"userId":"b"}}',)]
    assert [r.record_key for r in P.keyed_lines(spark.createDataFrame(lines, "line string")).collect()] == [None, "b"]
