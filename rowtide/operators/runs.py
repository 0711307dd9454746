"""Logged per-batch metrics of apply runs, and the commit ledger of the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.envelope import batch_of, utc_day

def _one():
    return F.lit(1).cast("long")
SUCCESS, FAILED = "SUCCESS", "FAILED"


def attempts(batch_runs: DataFrame) -> DataFrame:
    """Distinct logged rows: each is one attempt of a batch."""
    return batch_runs.distinct()


def metrics_history(batch_runs: DataFrame) -> DataFrame:
    """One row per (query, batch): the final attempt's metrics and the number of attempts."""
    a = attempts(batch_runs)
    final = F.max(F.struct(
        F.col("logged_at").alias("logged_at"),
        (F.col("status") == SUCCESS).alias("ok"),
        F.col("total_ms").alias("total_ms"),
        F.col("status").alias("status"),
        F.col("records").alias("records"),
        F.col("sql_retries").alias("sql_retries"),
        F.col("commit_retries").alias("commit_retries"),
    ))
    g = a.groupBy("query_id", "batch_id").agg(final.alias("f"), F.count(_one()).alias("attempts"))
    return g.select(
        "query_id", "batch_id", "f.status", "f.records", "f.total_ms", "f.sql_retries", "f.commit_retries",
        "f.logged_at", "attempts", (F.col("f.records") == 0).alias("empty"),
    )


def failed_batches(batch_runs: DataFrame) -> DataFrame:
    """Batches that failed at least once: how often, first failure, recovery, commit tried."""
    a = attempts(batch_runs)
    failed = F.col("status") == FAILED
    g = a.groupBy("query_id", "batch_id").agg(
        F.sum(failed.cast("long")).alias("failures"),
        F.min(F.when(failed, F.col("logged_at"))).alias("first_failed_at"),
        F.max(F.when(failed, F.col("logged_at"))).alias("_last_failed"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("logged_at"))).alias("_last_ok"),
        F.max((failed & F.col("commit_ms").isNotNull()).cast("int")).alias("_commit"),
    )
    return g.where(F.col("failures") > 0).select(
        "query_id", "batch_id", "failures", "first_failed_at",
        F.coalesce(F.col("_last_ok") > F.col("_last_failed"), F.lit(False)).alias("recovered"),
        (F.col("_commit") == 1).alias("commit_tried"),
    )


def retry_summary(batch_runs: DataFrame) -> DataFrame:
    """Per query: attempts, batches, retries, share of retried attempts, durations, time span."""
    a = attempts(batch_runs)
    retried = (F.col("sql_retries") > 0) | (F.col("commit_retries") > 0)
    return a.groupBy("query_id").agg(
        F.count(_one()).alias("attempts"),
        F.countDistinct("batch_id").alias("batches"),
        F.sum("sql_retries").cast("bigint").alias("sql_retries"),
        F.sum("commit_retries").cast("bigint").alias("commit_retries"),
        F.avg(retried.cast("double")).alias("retried_share"),
        F.avg("total_ms").alias("avg_total_ms"),
        F.max("total_ms").alias("max_total_ms"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
    )


def metrics_history_daily(batch_runs: DataFrame) -> DataFrame:
    """Per (query, UTC day of logging): successful batches, failures, records, durations, retries."""
    a = attempts(batch_runs).withColumn("day", utc_day(F.col("logged_at")))
    ok = F.col("status") == SUCCESS
    return a.groupBy("query_id", "day").agg(
        F.countDistinct(F.when(ok, F.col("batch_id"))).alias("batches"),
        F.sum((F.col("status") == FAILED).cast("long")).alias("failed_attempts"),
        F.coalesce(F.sum(F.when(ok, F.col("records"))), F.lit(0)).cast("bigint").alias("records"),
        F.avg("total_ms").alias("avg_total_ms"),
        F.max("total_ms").alias("max_total_ms"),
        F.sum("sql_retries").cast("bigint").alias("sql_retries"),
        F.sum("commit_retries").cast("bigint").alias("commit_retries"),
    )


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Batches the commit ledger records more than once, across query ids."""
    g = ledger.groupBy("batch_id").agg(
        F.count(_one()).alias("commits"),
        F.countDistinct("query_id").alias("queries"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
    )
    return g.where(F.col("commits") >= 2)


def uncommitted_batches(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Minute batches of the log with no ledger row, and whether they precede the stop."""
    per_batch = records.withColumn("batch_id", batch_of(F.col("log_ts"))).groupBy("batch_id").agg(
        F.count(_one()).alias("records")
    )
    committed = ledger.select("batch_id").distinct()
    last = ledger.agg(F.max("batch_id")).scalar()
    return per_batch.join(committed, "batch_id", "left_anti").select(
        "batch_id", "records", F.coalesce(F.col("batch_id") < last, F.lit(False)).alias("before_stop")
    )


def committed_batches(ledger: DataFrame) -> DataFrame:
    return ledger.select("batch_id").distinct()
