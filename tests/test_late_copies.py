"""A record counts once however late its exported copy arrives, and streams read tables stored as folders."""

import os
import tempfile

from pyspark.sql import functions as F

from rowtide import jobs
from rowtide.functions import envelope as E
from rowtide.operators import publish as P

from helpers import envelope, rows_of


def test_stream_reads_a_table_of_several_files(spark, tables_root):
    source, folder = os.path.join(tables_root, "sf0.001"), tempfile.mkdtemp(prefix="parts-")
    for name, files in (("change_log", 3), ("user_snapshot", 1)):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(files).write.parquet(f"{folder}/{name}.parquet")
    assert rows_of(jobs.stream_apply_topic_job(spark, folder)) == rows_of(jobs.apply_changes_job(spark, source))


def test_text_after_the_object_is_malformed(spark):
    good = envelope("c", "a")
    lines = [good, f" {good}  ", f"{good} x", good + good, f"{good},{good}", f"{good}],[{good}", f"{good},null", None]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, value string")
    valid = rows.where(E.parse(F.col("value")).isNotNull()).collect()
    assert [r.i for r in valid] == [0, 1]


def test_only_text_keys_are_published(spark):
    rows = [("f", k, k, line) for k, line in enumerate([envelope("c", 7), envelope("c", "7")], 1)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, arrival long, line string")
    assert [r.line_no for r in P.publish_records(lines).collect()] == [2]


def test_days_do_not_depend_on_the_time_zone(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    jobs_by_day = (jobs.daily_live_rows_job, jobs.lookup_miss_report_job, jobs.state_as_of_job)
    want = [job(spark, folder).select(F.hash("*")).collect() for job in jobs_by_day]
    spark.conf.set("spark.sql.session.timeZone", "America/Caracas")
    try:
        got = [job(spark, folder).select(F.hash("*")).collect() for job in jobs_by_day]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [sorted(x) for x in got] == [sorted(x) for x in want]
