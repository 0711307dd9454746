"""The parallel building blocks: dense sequence, chunked keyed scan, Java hash routing."""

import random

from pyspark.sql import functions as F

from rowtide.functions.java_hash import java_string_hash, partition_for
from rowtide.plans.keyed_scan import in_next_row, key_total, keyed_scan, last_before, max_before, next_after, sum_before
from rowtide.plans.sequence import with_sequence


def java_hash(s: str) -> int:
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_sequence_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = with_sequence(df, ["a", "b"], "seq", partitions=13).collect()
    by_order = sorted(rows)
    assert sorted(r.seq for r in got) == list(range(1, 501))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.seq)] == by_order


def test_sequence_keeps_copies_once(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z"), (3, "z")], "k int, v string")
    got = with_sequence(df, ["k"], "seq", distinct=True).orderBy("seq").collect()
    assert [(r.k, r.v, r.seq) for r in got] == [(1, "x", 1), (2, "y", 2), (3, "z", 3)]


def brute(rows):
    out = {}
    by_key = {}
    for k, seq, v in rows:
        by_key.setdefault(k, []).append((seq, v))
    for k, items in by_key.items():
        items.sort()
        for i, (seq, v) in enumerate(items):
            before = [x for _, x in items[:i] if x is not None]
            after = [x for _, x in items[i + 1:] if x is not None]
            out[seq] = (
                before[-1] if before else None,
                after[0] if after else None,
                max(before) if before else None,
                i,
                len(items),
            )
    return out


def test_chunked_scan_matches_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for seq in range(1, 400):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randrange(20)}"
        rows.append((key, seq, rng.choice([None, rng.randrange(1000)])))
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    values = [
        last_before("last", F.col("v")), next_after("next", F.col("v")), max_before("mx", F.col("v")),
        sum_before("n_before", F.lit(1).cast("long")), key_total("n", F.lit(1).cast("long")),
    ]
    want = brute(rows)
    for hot_rows, chunk_rows in ((10**9, 10**9), (10, 17), (1, 3)):
        got = keyed_scan(df, ["k"], ["seq"], "seq", values, hot_rows=hot_rows, chunk_rows=chunk_rows).collect()
        assert {r.seq: (r["last"], r["next"], r.mx, r.n_before, r.n) for r in got} == want


def test_next_row_is_found_within_and_across_chunks(spark):
    rows = [("hot" if seq % 5 else "cold", seq) for seq in range(1, 90)]
    df = spark.createDataFrame(rows, "k string, seq long")
    want = {seq: min((s for k, s in rows if k == key and s > seq), default=None) for key, seq in rows}
    for hot_rows, chunk_rows in ((10**9, 10**9), (30, 7), (1, 3)):
        got = keyed_scan(df, ["k"], ["seq"], "seq", [in_next_row("n", F.col("seq"))], hot_rows=hot_rows, chunk_rows=chunk_rows)
        assert {r.seq: r.n for r in got.collect()} == want


def test_unkeyed_scan_runs_over_the_whole_table(spark):
    rows = [(i, (i * 37) % 101) for i in range(1, 300)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = keyed_scan(df, [], ["seq"], "seq", [max_before("mx", F.col("v"))], chunk_rows=16).collect()
    running, want = None, {}
    for seq, v in rows:
        want[seq] = running
        running = v if running is None else max(running, v)
    assert {r.seq: r.mx for r in got} == want


def test_java_hash_and_partition(spark):
    keys = ["u1", "u2", "u3", "u4", "u5", "polygenelubricants", "Zoë", "😀", "", "u0000000042", " u1\t", "日本語キー"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select("k", java_string_hash(F.col("k")).alias("h"), partition_for(F.col("k"), 3).alias("p3"),
                    partition_for(F.col("k"), 12).alias("p12")).collect()
    for r in got:
        assert r.h == java_hash(r.k)
        assert r.p3 == abs(java_hash(r.k)) % 3
        assert r.p12 == abs(java_hash(r.k)) % 12
    by_key = {r.k: r for r in got}
    assert by_key["u1"].h == 3676 and by_key["u1"].p3 == 1
    assert by_key["polygenelubricants"].h == -2147483648 and by_key["polygenelubricants"].p3 == 2
    assert by_key["Zoë"].h == 90166 and by_key["😀"].h == 1772899


def test_apply_plan_stays_in_the_jvm_and_partitions_by_key(spark, tables_root):
    import os

    from rowtide import jobs

    df = jobs.apply_changes_job(spark, os.path.join(tables_root, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "windowspecdefinition(user_id" in plan


def test_value_after_takes_linear_time_and_survives_chunks(spark):
    df = spark.range(30_000).select(F.lit("k").alias("k"), F.col("id").alias("seq"), F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    for chunk_rows in (10**9, 1000):
        out = keyed_scan(df, ["k"], ["seq"], "seq", [next_after("n", F.col("v"))], hot_rows=10, chunk_rows=chunk_rows)
        wrong = out.where(~F.col("n").eqNullSafe(F.when((F.floor(F.col("seq") / 7) + 1) * 7 < 30_000, (F.floor(F.col("seq") / 7) + 1) * 7)))
        assert wrong.count() == 0
