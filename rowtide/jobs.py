"""Ready-made jobs over a folder of stored tables.

Each job takes a SparkSession and the folder that holds the deployment's
tables (``change_log``, ``change_files``, ``user_snapshot``, ``user_profiles``,
``batch_runs``, ``commit_ledger``, each as ``<name>.parquet``) and returns a
DataFrame. The jobs wire sources to operators; the operators hold the logic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide import spec
from rowtide.functions import envelope as E
from rowtide.operators import apply as A
from rowtide.operators import decode as D
from rowtide.operators import files as FL
from rowtide.operators import history as H
from rowtide.operators import monitoring as M
from rowtide.operators import ordering as O
from rowtide.operators import publish as P
from rowtide.operators import quality as Q
from rowtide.operators import runs as R
from rowtide.operators.feed import lost_changes
from rowtide.session import lasting_dir, new_work_dir
from rowtide.sinks import files as W
from rowtide.sinks.jdbc import JdbcTarget
from rowtide.sinks.table_store import TableStore
from rowtide.sinks.topic import read_topic_folder, write_topic
from rowtide.sources.change_files import read_change_files, scan_change_files
from rowtide.plans.sequence import with_sequence
from rowtide.sources.change_log import ARRIVAL_ORDER, read_change_log, scan_change_log
from rowtide.streaming import apply_stream as S
from rowtide.tables import table

TARGET = list(spec.TARGET_COLUMNS)
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}  # the embedded database that comes with Spark


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_change_log(read_change_log(spark, _path(tables_dir, "change_log")))


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_change_log(spark, _path(tables_dir, "change_log"))
    return scan_change_log(records, prepare=D.decode_events)


APPLY_INPUT = (
    "log_partition", "log_offset", "log_ts", "op", "user_id", "name", "created_ms", "modified_ms", "event_ts",
    "error_reason",
)


def log_changes(spark: SparkSession, tables_dir: str, records: DataFrame | None = None, fields: Sequence[str] = (), before: Sequence[str] = ()) -> DataFrame:
    """Valid change rows of the log, numbered by arrival.

    Payloads are decoded before the arrival shuffle and only the decoded
    fields travel on: the raw JSON is neither shuffled nor kept. ``fields`` names
    further text fields of the image to keep, ``before`` those of the before image.
    """
    if records is None:
        records = read_change_log(spark, _path(tables_dir, "change_log"))
    decoded, fields = D.decode_events(records, fields=fields, before=before), [*fields, *[f"before_{f}" for f in before]]
    slim = decoded.select(*APPLY_INPUT, *fields)
    numbered = with_sequence(slim, ARRIVAL_ORDER, "arrival", distinct=True)
    return A.change_rows(D.valid_events(numbered), fields)


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_snapshot").select(*TARGET)


# ---- scans and decoding ----------------------------------------------------


def scan_change_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct topic record once, with its arrival number."""
    return log_records(spark, tables_dir)


def scan_change_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing-file lines, cleaned, blank lines dropped, numbered in file order."""
    return scan_change_files(read_change_files(spark, _path(tables_dir, "change_files")))


def decode_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed change events of the topic with their error reason."""
    ev = log_events(spark, tables_dir)
    return ev.select("arrival", *D.EVENT_COLUMNS)


def decode_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records counted by reason and partition; each invalid record, with its raw
    payload and reason, is written to a quarantine table first."""
    events = log_events(spark, tables_dir)
    W.write_new_table(O.with_batch(D.quarantine_rows(events)), f"{new_work_dir(spark, 'quarantine')}/quarantine")
    return D.decode_errors(events)


def normalize_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event time of every decodable record, with the form it was given in."""
    return D.normalize_event_time(log_events(spark, tables_dir))


def extract_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user key of every decodable record and the image it came from."""
    return D.extract_key(log_events(spark, tables_dir))


def flatten_image_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable events as flat rows of the chosen image."""
    return D.flatten_image(log_events(spark, tables_dir))


def enrich_tag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every keyed event with its derived tag."""
    return D.enrich_tag(log_events(spark, tables_dir))


def database_table(spark: SparkSession, url: str | None = None) -> JdbcTarget:
    """The user table of a SQL database.

    With no ``url`` it lives in an embedded in-memory database inside this
    Spark application (no server, no port).
    """
    return JdbcTarget(spark, url or f"jdbc:derby:memory:rowtide_{uuid.uuid4().hex[:10]};create=true", properties=DERBY)


def define_target_job(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Valid creates and updates shaped as rows of the target table, which is created if it is absent."""
    database_table(spark, url).ensure_tables()
    return D.define_target(log_events(spark, tables_dir))


def validate_events_job(spark: SparkSession, tables_dir: str, on_error: str = "flag") -> DataFrame:
    """Event counts by partition, op and validation outcome; with ``on_error="fail"`` any invalid event fails the run."""
    return D.validate_events(D.require_valid(log_events(spark, tables_dir), on_error))


def schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields the event schema does not know."""
    return D.schema_drift(log_records(spark, tables_dir))


def constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each constraint-rejected event was rejected."""
    return D.constraint_violations(log_events(spark, tables_dir))


def key_changing_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose before and after images name different keys."""
    return D.key_changing_updates(log_records(spark, tables_dir))


# ---- applying changes -------------------------------------------------------


def apply_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after the whole change log, in per-key arrival order."""
    return A.apply_changes(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def net_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per touched key."""
    return H.net_changes(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def apply_inserts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after only the creates, inserted rows flagged; conflicting creates go to a report."""
    start, changes = snapshot(spark, tables_dir), log_changes(spark, tables_dir)
    W.write_new_table(A.insert_conflicts(start, changes), f"{new_work_dir(spark, 'insert-conflicts')}/conflicts")
    return A.apply_inserts(start, changes)


def apply_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after only the updates, updated rows flagged."""
    return A.apply_updates(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def apply_deletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after only the deletes."""
    return A.apply_deletes(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def apply_in_event_time_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table with each key's events applied in event-time order."""
    return A.apply_in_event_time_order(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def bulk_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after minute batches, each key's batch events in event-time order."""
    return A.bulk_apply(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


STATE_AS_OF = "2026-03-15 00:00:00"


def state_as_of_job(spark: SparkSession, tables_dir: str, as_of: str = STATE_AS_OF) -> DataFrame:
    """The user table as it stood at an append-time moment (UTC).

    Arrival ranks by append time first, so the records before the moment keep
    their order when the rest are left out; the cut is pushed into the scan.
    """
    records = read_change_log(spark, _path(tables_dir, "change_log")).where(
        F.col("log_ts") < E.utc_moment(as_of))
    return A.state_as_of(snapshot(spark, tables_dir), log_changes(spark, tables_dir, records), as_of)


def row_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every user row."""
    return H.row_versions(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def daily_live_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live rows and effective changes per day of append time."""
    days = log_records(spark, tables_dir).select(E.utc_day(F.col("log_ts")).alias("day"))
    return H.daily_live_rows(snapshot(spark, tables_dir), log_changes(spark, tables_dir), days)


def user_lifecycles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each touched user's effective changes, ignored events and live periods."""
    return H.user_lifecycles(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added, removed or changed by the whole log."""
    old = snapshot(spark, tables_dir)
    return H.snapshot_diff(old, A.apply_changes(old, log_changes(spark, tables_dir)))


def orphan_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes that found no live row."""
    return H.orphan_changes(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def duplicate_creates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates rejected because the key was live."""
    return H.duplicate_creates(snapshot(spark, tables_dir), log_changes(spark, tables_dir))


def lost_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes whose before image disagrees with the stored row: an earlier change was lost, repeated or out of order."""
    return lost_changes(snapshot(spark, tables_dir), log_changes(spark, tables_dir, before=["userId", "name"]))


# ---- order and batches -------------------------------------------------------


def key_ordered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each keyed event's place among its key's events by arrival."""
    return O.key_ordered(log_events(spark, tables_dir))


def order_by_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events ranked by arrival and by event time within their key."""
    return O.order_by_event_time(D.valid_events(log_events(spark, tables_dir)))


def split_single_multi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events split by whether their key has one or several events in the batch."""
    return O.split_single_multi(D.valid_events(log_events(spark, tables_dir)))


def audit_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events older than an earlier event of their key within the batch."""
    return O.audit_order(D.valid_events(log_events(spark, tables_dir)))


def audit_out_of_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events older than an earlier event of their key anywhere in the log, written to an audit table."""
    path = f"{new_work_dir(spark, 'audit')}/audit"
    W.write_new_table(O.audit_out_of_order(D.valid_events(log_events(spark, tables_dir))), path)
    return spark.read.parquet(path)


def late_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events behind the stream's 5-second watermark (still applied)."""
    return O.late_events(D.valid_events(log_events(spark, tables_dir)))


def stream_op_counts_per_minute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-minute op counts of on-time valid events."""
    return O.op_counts_per_minute(D.valid_events(log_events(spark, tables_dir)))


# ---- bad data ---------------------------------------------------------------


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "user_profiles")


def enrich_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with their profile attributes, misses marked."""
    return Q.enrich_lookup(D.valid_events(log_events(spark, tables_dir)), profiles(spark, tables_dir))


def dead_letter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error table after adding the records that failed decoding, validation or enrichment."""
    path = f"{lasting_dir(spark, 'dead-letter', tables_dir)}/errors"
    W.append_batches(Q.dead_letter(log_events(spark, tables_dir), profiles(spark, tables_dir)), path)
    return W.newest_batches(spark, path, ["batch_id"]).select(
        "arrival", "log_partition", "log_offset", "batch_id", "user_id", "op", "error_reason", "value")


def quarantine_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events blocked behind an earlier failure of their key in the batch."""
    return Q.quarantine_keys(log_events(spark, tables_dir), profiles(spark, tables_dir))


def slim_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events of the log, valid or not, numbered by arrival and without their payloads."""
    records = read_change_log(spark, _path(tables_dir, "change_log"))
    return scan_change_log(records, prepare=lambda df: D.decode_events(df).select(*APPLY_INPUT))


def enrich_with_dead_letters(spark: SparkSession, tables_dir: str, work: str, events: DataFrame | None = None) -> DataFrame:
    """The table after the guarded apply; failed and blocked events go to ``work``/errors.

    ``events`` are those of ``slim_events``, if the caller has them.
    """
    events = slim_events(spark, tables_dir) if events is None else events
    records = read_change_log(spark, _path(tables_dir, "change_log"))
    W.write_new_table(Q.set_aside(events, profiles(spark, tables_dir), records), f"{work}/errors")
    passing = Q.passing(D.valid_events(events), spark.read.parquet(f"{work}/errors"))
    return A.apply_changes(snapshot(spark, tables_dir), A.change_rows(passing))


def enrich_with_dead_letters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after applying only events that neither failed nor were blocked.

    Failed events (with reason) and blocked events (reason ``blocked``, so they
    can be replayed) are written by batch to an error table.
    """
    return enrich_with_dead_letters(spark, tables_dir, new_work_dir(spark, "enrich-errors"))


def lookup_miss_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rate of profile-lookup misses."""
    return Q.lookup_miss_report(D.valid_events(log_events(spark, tables_dir)), profiles(spark, tables_dir))


def case_colliding_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that differ only in case or surrounding white space."""
    return Q.case_colliding_keys(log_events(spark, tables_dir), snapshot(spark, tables_dir))


def redelivered_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads written to the topic at more than one offset."""
    return Q.redelivered_records(log_records(spark, tables_dir))


# ---- monitoring --------------------------------------------------------------


def batch_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts of records, outcomes, ops and keys."""
    return M.batch_metrics(log_events(spark, tables_dir))


def partition_skew_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How records spread over topic partitions."""
    return M.partition_skew(log_records(spark, tables_dir))


def hot_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most valid events."""
    return M.hot_keys(D.valid_events(log_events(spark, tables_dir)))


def approx_distinct_users_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users with valid changes per hour."""
    return M.approx_distinct_users_hourly(D.valid_events(log_events(spark, tables_dir)))


def approx_delivery_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated delivery-lag percentiles per partition."""
    return M.approx_delivery_lag_quantiles(D.valid_events(log_events(spark, tables_dir)))


def approx_heavy_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of valid changes."""
    return M.approx_heavy_keys(D.valid_events(log_events(spark, tables_dir)))


def delivery_lag_by_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact delivery lag per partition."""
    return M.delivery_lag_by_partition(D.valid_events(log_events(spark, tables_dir)))


# ---- run metrics and the ledger -----------------------------------------------


def batch_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "batch_runs")


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "commit_ledger")


def metrics_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table, one row per batch of every apply run, after adding the logged metrics.

    The final attempt at a batch wins, and a later run's row replaces an earlier one's.
    """
    path = f"{lasting_dir(spark, 'metrics-history', tables_dir)}/history"
    W.append_batches(R.metrics_history(batch_runs(spark, tables_dir)), path)
    return W.newest_batches(spark, path, ["query_id", "batch_id"]).select(
        "query_id", "batch_id", "status", "records", "total_ms", "sql_retries", "commit_retries",
        "logged_at", "attempts", "empty")


def failed_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that failed at least once."""
    return R.failed_batches(batch_runs(spark, tables_dir))


def retry_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retries and durations per apply query."""
    return R.retry_summary(batch_runs(spark, tables_dir))


def metrics_history_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily trend table of the logged batch metrics, one row per query and day, after adding this run's."""
    path = f"{lasting_dir(spark, 'metrics-daily', tables_dir)}/daily"
    W.append_batches(R.metrics_history_daily(batch_runs(spark, tables_dir)), path)
    return W.newest_batches(spark, path, ["query_id", "day"]).select(
        "query_id", "day", "batches", "failed_attempts", "records", "avg_total_ms", "max_total_ms",
        "sql_retries", "commit_retries")


def ledger_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches committed more than once."""
    return R.ledger_duplicates(ledger(spark, tables_dir))


def uncommitted_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute batches of the log that the ledger does not hold."""
    return R.uncommitted_batches(log_records(spark, tables_dir), ledger(spark, tables_dir))


APPLIED_BATCHES = "key bigint, counts struct<query_id: string, records: bigint, committed_at: timestamp>"


def resume_after_stop_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The stored table after applying only the batches that no ledger holds.

    Batches in the ledger under any query id are skipped; the others, gaps
    before the stop included, are applied in batch order. The changed rows and
    a ledger row per applied batch under a new query id are committed at once,
    and a metrics row per applied batch follows. A later run over the same
    ``folder`` goes on from there; without one, the run has a new folder.
    """
    folder = folder or new_work_dir(spark, "resume")
    query_id = f"resume-{uuid.uuid4()}"
    store = TableStore(spark, f"{folder}/store", snapshot(spark, tables_dir))
    resumed = store.totals(APPLIED_BATCHES).select(F.col("key").alias("batch_id"))
    committed = R.committed_batches(ledger(spark, tables_dir).select("batch_id").union(resumed))
    todo = O.with_batch(log_events(spark, tables_dir)).join(committed, "batch_id", "left_anti")
    per_batch = todo.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    records = per_batch.agg(F.sum("records")).first()[0]
    if records:
        applied = F.struct(F.lit(query_id).alias("query_id"), "records", F.current_timestamp().alias("committed_at"))
        totals = per_batch.select(F.col("batch_id").alias("key"), applied.alias("counts"))
        store.apply_batch(query_id, 0, A.change_rows(D.valid_events(todo)), records, totals=totals)
        new = store.totals(APPLIED_BATCHES).select(F.col("key").alias("batch_id"), "counts.*").where(F.col("query_id") == query_id)
        W.write_by_batch(new.select("query_id", "batch_id", F.lit("SUCCESS").alias("status"), "records", F.col("committed_at").alias("logged_at")),
                         f"{folder}/metrics", ["query_id"])
    return store.current().select(*TARGET)


# ---- landing files and publishing ---------------------------------------------


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_change_files(spark, _path(tables_dir, "change_files"))


def kept_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_change_files(file_lines(spark, tables_dir), prepare=P.keyed_lines)


def file_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = file_lines(spark, tables_dir)
    return scan_change_files(lines, prepare=lambda df: D.decode_events(df, value="line"))


def file_line_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, lines ready to apply and lines failed, by reason."""
    return FL.file_line_errors(file_events(spark, tables_dir))


def resent_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that repeat another file's whole content."""
    return FL.resent_files(file_lines(spark, tables_dir))


def batch_apply_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table after applying every landing file in file and line order.

    The new table goes to a new folder (never over the table read), and the
    invalid lines, with file, line number and reason, to an error folder.
    """
    work = new_work_dir(spark, "batch-apply-files")
    events = file_events(spark, tables_dir)
    W.write_new_table(events.where(F.col("error_reason").isNotNull()).select(
        "file_path", "line_no", "error_reason", "line"), f"{work}/errors")
    changes = A.change_rows(D.valid_events(events))
    W.write_new_table(A.apply_changes(snapshot(spark, tables_dir), changes), f"{work}/table")
    return spark.read.parquet(f"{work}/table")


def route_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic partition of every key seen in the log."""
    return P.route_by_key(log_events(spark, tables_dir))


def misrouted_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose topic partition is not the one their key routes to."""
    return P.misrouted_records(log_events(spark, tables_dir))


def published_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.publish_records(kept_file_lines(spark, tables_dir))


def publish(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Publish the landing lines to a topic folder under ``work``, with rejects and a delivery row per record; return the records."""
    lines = kept_file_lines(spark, tables_dir)
    write_topic(P.publish_records(lines), path=f"{work}/topic")
    W.write_new_table(P.rejected_lines(lines), f"{work}/rejects")
    written = read_topic_folder(spark, f"{work}/topic")
    W.write_new_table(written.select("record_key", "log_partition", "log_offset"), f"{work}/delivery")
    return written


def delivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, what publishing the landing files wrote, from the delivery row of each sent record."""
    work = new_work_dir(spark, "delivery")
    publish(spark, tables_dir, work)
    return P.delivery_report(spark.read.parquet(f"{work}/delivery"))


def publish_in_time_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landing lines in event-time order and return each record's place within its key."""
    path = f"{new_work_dir(spark, 'time-order')}/topic"
    write_topic(P.publish_in_time_order(published_records(spark, tables_dir)), path=path, columns=P.TIMED_COLUMNS)
    return read_topic_folder(spark, path, ["file_path", "line_no", "record_key", "log_partition", "event_ts", "key_position"])


def stage_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the staging table holds after the last batch: that batch's enriched valid events."""
    valid = O.with_batch(D.valid_events(log_events(spark, tables_dir)))
    last = valid.agg(F.max("batch_id").alias("batch_id"))
    rows = valid.join(F.broadcast(last), "batch_id").select(
        "batch_id", "arrival", "user_id", "op", "name", E.tag(F.col("user_id")).alias("enriched_data"), "event_ts"
    )
    path = f"{new_work_dir(spark, 'staging')}/staging"
    W.replace_table(rows, path)
    return spark.read.parquet(path)


# ---- streaming ----------------------------------------------------------------



def _drain_log_into_store(spark: SparkSession, tables_dir: str, purpose: str) -> TableStore:
    """Run the streaming apply over the stored log until drained; return its store."""
    work = new_work_dir(spark, purpose)
    store = TableStore(spark, f"{work}/store", snapshot(spark, tables_dir))
    schema = read_change_log(spark, _path(tables_dir, "change_log")).schema
    stream = S.read_log_stream(spark, _path(tables_dir, "change_log"), schema)
    q = S.stream_apply(stream, store, f"{work}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return store


def stream_apply_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table once the change stream is drained, one committed version per batch."""
    return _drain_log_into_store(spark, tables_dir, "stream-apply").current().select(*TARGET)


def stream_batch_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics rows the streaming apply wrote, one per micro-batch."""
    return _drain_log_into_store(spark, tables_dir, "stream-metrics").metrics()


def commit_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commit ledger of a drained streaming apply: each batch recorded once, with its version."""
    return _drain_log_into_store(spark, tables_dir, "stream-ledger").ledger()


def stream_dead_letter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records written by the streaming dead-letter query, once each."""
    work = new_work_dir(spark, "stream-dead-letter")
    store = TableStore(spark, f"{work}/store", snapshot(spark, tables_dir))
    schema = read_change_log(spark, _path(tables_dir, "change_log")).schema
    stream = S.read_log_stream(spark, _path(tables_dir, "change_log"), schema)
    S.dead_letter_stream(stream, store, f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    errors = store.errors(S.ERRORS_SCHEMA)
    return errors.select(*S.ERROR_COLUMNS)


def jdbc_apply_batch_job(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """The database table after applying the change log as one batch, read back."""
    target = database_table(spark, url)
    target.load(snapshot(spark, tables_dir))
    target.apply_batch(log_changes(spark, tables_dir), "batch-job", 0)
    return target.read().select(*TARGET)


def publish_change_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landing lines to a new topic folder and return the records as written."""
    return publish(spark, tables_dir, new_work_dir(spark, "publish"))


def staged_bulk_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every batch's enriched events (one staging partition per batch), set aside invalid ones,
    and apply the staged events batch by batch in event-time order."""
    work = new_work_dir(spark, "staged-bulk")
    events = O.with_batch(log_events(spark, tables_dir))
    D.quarantine_rows(events).write.parquet(f"{work}/errors")
    staged = A.change_rows(D.valid_events(events)).withColumn("batch_id", E.batch_of(F.col("log_ts")))
    staged.write.partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        f"{work}/staging"
    )
    return A.bulk_apply(snapshot(spark, tables_dir), spark.read.parquet(f"{work}/staging"))
