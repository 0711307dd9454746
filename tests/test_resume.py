"""Resuming after a stop: a second run finds what the first has applied."""

import os

from helpers import rows_of
from rowtide import jobs
from rowtide.sinks.table_store import TableStore


def test_a_second_run_applies_nothing_again(spark, tables_root, tmp_path):
    tables, folder = os.path.join(tables_root, "odd"), str(tmp_path)
    first = rows_of(jobs.resume_after_stop_job(spark, tables, folder))
    store = TableStore(spark, f"{folder}/store", jobs.snapshot(spark, tables))
    applied = rows_of(store.totals(jobs.APPLIED_BATCHES))
    assert applied and store.committed_version() == 1
    assert spark.read.parquet(f"{folder}/metrics").count() == len(applied)
    assert rows_of(jobs.resume_after_stop_job(spark, tables, folder)) == first
    assert TableStore(spark, f"{folder}/store", jobs.snapshot(spark, tables)).committed_version() == 1
