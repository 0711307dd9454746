"""The streaming op counter emits final one-minute windows and drops rows behind the watermark."""

import datetime as dt
import os
import tempfile

from rowtide.streaming.monitor import op_counts_stream

from helpers import BASE, LOG_SCHEMA, envelope, log_df


def test_final_windows_and_late_rows(spark):
    work = tempfile.mkdtemp(prefix="monitor-test-")
    landing = os.path.join(work, "in")
    log_df(spark, [envelope("c", "a", t=1), envelope("u", "a", t=2), envelope("c", "b", t=70)]).coalesce(1).write.parquet(
        os.path.join(landing, "b1"))
    stream = (spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", 1).parquet(landing))
    q = (op_counts_stream(stream).writeStream.outputMode("append").format("memory")
         .queryName("op_counts_test").option("checkpointLocation", os.path.join(work, "ck")).start())
    q.processAllAvailable()
    # The second file moves the watermark to 195 s; its event at 3 s is behind it.
    log_df(spark, [envelope("u", "b", t=200), envelope("u", "a", t=3)], start=10).coalesce(1).write.parquet(
        os.path.join(landing, "b2"))
    q.processAllAvailable()
    rows = spark.sql("SELECT * FROM op_counts_test").collect()
    q.stop()
    by_window = {}
    for r in rows:
        by_window.setdefault(r.window_start.replace(tzinfo=None), {})[r.op] = r.events
    minute0 = BASE.replace(tzinfo=None)
    minute1 = minute0 + dt.timedelta(minutes=1)
    assert by_window[minute0] == {"c": 1, "u": 1}
    assert by_window[minute1] == {"c": 1}
    assert len(rows) == len({(r.window_start, r.op) for r in rows})
