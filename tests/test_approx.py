"""Estimates stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from rowtide import jobs
from rowtide.operators import decode as D


def test_distinct_users_per_hour_within_five_percent(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    got = {r.hour: r.approx_users for r in jobs.approx_distinct_users_hourly_job(spark, folder).collect()}
    valid = D.valid_events(jobs.log_events(spark, folder))
    exact = valid.groupBy(F.date_trunc("hour", "log_ts").alias("hour")).agg(F.countDistinct("user_id").alias("n"))
    for r in exact.collect():
        assert abs(got[r.hour] - r.n) <= 0.05 * r.n


def nearest_rank(values, q):
    values = sorted(values)
    import math
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_lag_quantiles_within_two_percent(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    got = {r.log_partition: r for r in jobs.approx_delivery_lag_quantiles_job(spark, folder).collect()}
    valid = D.valid_events(jobs.log_events(spark, folder))
    lags = {}
    for r in valid.select("log_partition", (F.floor(F.unix_micros("log_ts") / 1000) - F.col("event_ts")).alias("lag")).collect():
        lags.setdefault(r.log_partition, []).append(r.lag)
    for p, values in lags.items():
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            exact = nearest_rank(values, q)
            assert abs(got[p][col] - exact) <= 0.02 * abs(exact) + 1e-9


def test_heavy_keys_cover_every_one_percent_key(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    valid = D.valid_events(jobs.log_events(spark, folder))
    counts = {r.user_id: r["count"] for r in valid.groupBy("user_id").count().collect()}
    n = sum(counts.values())
    got = {r.user_id: r.approx_events for r in jobs.approx_heavy_keys_job(spark, folder).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert k not in got
