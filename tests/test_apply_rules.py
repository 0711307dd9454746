"""The table rules on small hand-built logs, and the apply against a row-by-row model."""

import itertools
import random

import pytest

from rowtide.operators import apply as A
from rowtide.operators import decode as D
from rowtide.operators import history as H
from rowtide.sources.change_log import scan_change_log

from helpers import envelope, log_df, ms, rows_of, snapshot_df


def changes_of(spark, lines):
    return A.change_rows(D.valid_events(D.decode_events(scan_change_log(log_df(spark, lines)))))


def table(spark, lines, start_keys=(), **kw):
    out = A.apply_changes(snapshot_df(spark, start_keys), changes_of(spark, lines), **kw)
    return {r.user_id: r for r in out.collect()}


def test_create_alone_inserts(spark):
    t = table(spark, [envelope("c", "a", "A")])
    assert list(t) == ["a"] and t["a"].name == "A" and t["a"].enriched_data == "ENRICHED-a"


def test_update_or_delete_of_absent_key_does_nothing(spark):
    assert table(spark, [envelope("u", "a"), envelope("d", "a")]) == {}


def test_second_create_is_ignored_and_first_row_stays(spark):
    t = table(spark, [envelope("c", "a", "first"), envelope("c", "a", "second")])
    assert t["a"].name == "first"


def test_second_create_fails_when_conflicts_fail(spark):
    with pytest.raises(A.ConflictError):
        table(spark, [envelope("c", "a", "first"), envelope("c", "a", "second")], on_conflict="fail")


def test_update_keeps_creation_time(spark):
    t = table(spark, [envelope("c", "a", "A", t=0, created=ms(0)), envelope("u", "a", "B", t=5, created=ms(99))])
    assert t["a"].name == "B"
    assert int(t["a"].created_timestamp.timestamp() * 1000) == ms(0)
    assert int(t["a"].last_modified_timestamp.timestamp() * 1000) == ms(5)


def test_create_delete_update_leaves_nothing(spark):
    assert table(spark, [envelope("c", "a"), envelope("d", "a"), envelope("u", "a")]) == {}


def test_create_delete_create_starts_afresh(spark):
    t = table(spark, [envelope("c", "a", "one", t=0), envelope("d", "a", t=1), envelope("c", "a", "two", t=2)])
    assert t["a"].name == "two"
    assert int(t["a"].created_timestamp.timestamp() * 1000) == ms(2)


def test_delete_with_after_image_deletes_that_key(spark):
    t = table(spark, [envelope("d", "b", image="after")], start_keys=["a", "b"])
    assert sorted(t) == ["a"]


def test_update_changing_key_targets_new_key_only(spark):
    line = '{"op":"u","before":{"userId":"a","name":"x"},"after":{"userId":"b","name":"y"},"timestamp":1}'
    t = table(spark, [line], start_keys=["a"])
    assert sorted(t) == ["a"] and t["a"].name == "old-a"


def test_keys_compare_byte_for_byte(spark):
    t = table(spark, [envelope("c", "U1"), envelope("c", "u1"), envelope("c", " u1")])
    assert sorted(t) == [" u1", "U1", "u1"]


def test_starting_rows_untouched_pass_through(spark):
    t = table(spark, [envelope("c", "new")], start_keys=["a", "b"])
    assert sorted(t) == ["a", "b", "new"] and t["a"].name == "old-a"


def test_decode_reasons(spark):
    # Payloads below are made up for the test: broken, unknown ops, keyless and overlong.
    lines = [
        '{"op":"c","after":{"userId":"a"',
        "",
        "null",
        "{}",
        '{"op":"C","after":{"userId":"a","name":"x"},"timestamp":1}',
        '{"op":"r","after":{"userId":"a","name":"x"},"timestamp":1}',
        '{"op":"c","after":{},"before":{"userId":"a","name":"x"},"timestamp":1}',
        '{"op":"c","after":{"userId":"a","name":"x"},"timestamp":"yesterday"}',
        '{"op":"c","after":{"userId":"a","name":null},"timestamp":1}',
        '{"op":"c","after":{"userId":"a","name":"' + "x" * 256 + '"},"timestamp":1}',
        '{"op":"c","after":{"userId":"' + "k" * 65 + '","name":"x"},"timestamp":1}',
        '{"op":"d","before":{"userId":"a","name":null},"timestamp":"2026-03-01T00:00:00Z"}',
        '{"op":"u","after":{"userId":"a","name":"x"},"timestamp":"1772323200123"}',
    ]
    ev = D.decode_events(scan_change_log(log_df(spark, lines))).orderBy("arrival").collect()
    assert [r.error_reason for r in ev] == [
        "malformed", "malformed", "malformed", "unknown_op", "unknown_op", "unknown_op", "no_key",
        "bad_timestamp", "constraint", "constraint", "constraint", None, None,
    ]
    assert ev[-2].event_ts == 1772323200000 and ev[-1].event_ts == 1772323200123


def test_time_forms(spark):
    lines = [
        '{"op":"c","timestamp":1772323200000}',
        '{"op":"c","timestamp":"1772323200000"}',
        '{"op":"c","timestamp":"2026-03-01T00:00:00.250Z"}',
        '{"op":"c","timestamp":"2026-02-30T00:00:00Z"}',
        '{"op":"c","timestamp":null}',
        '{"op":"c"}',
        '{"op":"c","timestamp":1.5}',
        '{"op":"c","timestamp":"2026-03-01 00:00:00"}',
    ]
    got = D.normalize_event_time(D.decode_events(scan_change_log(log_df(spark, lines)))).orderBy("arrival").collect()
    assert [r.ts_form for r in got] == ["number", "digits", "iso", "other", "missing", "missing", "other", "other"]
    assert [r.event_ts for r in got[:3]] == [1772323200000, 1772323200000, 1772323200250]


SNAPSHOT_MS = ms(-86400)


def model(start_keys, events):
    """Row-by-row model: events are (op, key, name, t_ms); rows are (name, created, modified)."""
    state = {k: ("old-" + k, SNAPSHOT_MS, SNAPSHOT_MS) for k in start_keys}
    for op, k, name, t in events:
        if op == "c" and k not in state:
            state[k] = (name, t, t)
        elif op == "u" and k in state:
            state[k] = (name, state[k][1], t)
        elif op == "d":
            state.pop(k, None)
    return state


def test_every_short_sequence_matches_the_model(spark):
    lines, events, live_keys = [], [], []
    t = 0
    for i, seq in enumerate(s for n in range(1, 5) for s in itertools.product("cud", repeat=n)):
        for start_live in (False, True):
            key = f"k{i}-{int(start_live)}"
            if start_live:
                live_keys.append(key)
            for op in seq:
                t += 1
                lines.append(envelope(op, key, f"{op}{t}", t=t, created=ms(t)))
                events.append((op, key, f"{op}{t}", ms(t)))
    got = {
        k: (r.name, int(r.created_timestamp.timestamp() * 1000), int(r.last_modified_timestamp.timestamp() * 1000))
        for k, r in table(spark, lines, start_keys=live_keys).items()
    }
    assert got == model(live_keys, events)


def test_batches_in_turn_equal_one_batch(spark):
    rng = random.Random(7)
    lines = [envelope(rng.choice("cud"), f"k{rng.randrange(6)}", f"n{i}", t=i) for i in range(120)]
    whole = table(spark, lines, start_keys=["k0", "k1"])
    snap = snapshot_df(spark, ["k0", "k1"])
    for lo, hi in ((0, 37), (37, 80), (80, 120)):
        part = changes_of(spark, lines[lo:hi])
        snap = A.apply_changes(snap, part)
        snap = spark.createDataFrame(snap.collect(), snap.schema)
    assert {r.user_id: r for r in snap.collect()} == whole


def test_hot_key_chunks_give_the_same_result(spark):
    rng = random.Random(11)
    lines = [envelope(rng.choice("cuudd"), rng.choice(["hot"] * 8 + ["a", "b"]), f"n{i}", t=i) for i in range(200)]
    ch = changes_of(spark, lines)
    snap = snapshot_df(spark, ["hot", "a"])
    plain = rows_of(A.apply_changes(snap, ch))
    chunked = rows_of(A.apply_changes(snap, ch, hot_rows=5, chunk_rows=7))
    assert plain == chunked
    by_time = rows_of(A.apply_changes(snap, ch, order=A.EVENT_TIME_ORDER))
    by_time_chunked = rows_of(A.apply_changes(snap, ch, order=A.EVENT_TIME_ORDER, hot_rows=5, chunk_rows=7))
    assert by_time == by_time_chunked
    v_plain = rows_of(H.row_versions(snap, ch))
    assert len(v_plain) > 0


def test_invalid_events_fail_the_run_unless_flagged(spark):
    # The broken payload is made up for the test.
    ev = D.decode_events(scan_change_log(log_df(spark, [envelope("c", "a"), '{"op":"x"}'])))
    with pytest.raises(D.InvalidEventsError):
        D.require_valid(ev)
    assert D.require_valid(ev, on_error="flag").count() == 2


def test_insert_conflicts_are_reported_or_fail(spark):
    ch = changes_of(spark, [envelope("c", "a", "one"), envelope("c", "a", "two"), envelope("c", "s0", "x")])
    snap = snapshot_df(spark, ["s0"])
    conflicts = {(r.user_id, r.name) for r in A.insert_conflicts(snap, ch).collect()}
    assert conflicts == {("a", "two"), ("s0", "x")}
    rows = {r.user_id: (r.name, r.inserted) for r in A.apply_inserts(snap, ch).collect()}
    assert rows == {"a": ("one", True), "s0": ("old-s0", False)}
    with pytest.raises(A.ConflictError):
        A.apply_inserts(snap, ch, on_conflict="fail")


def test_versions_are_sorted_once(spark):
    changes = changes_of(spark, [envelope("c", "a", "A", t=1), envelope("u", "a", "A2", t=2)])
    versions = H.row_versions(snapshot_df(spark, ["b"]), changes)
    assert len(versions.collect()) == 3
    plan = versions._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert sum("Sort [user_id" in line for line in plan.splitlines()) == 1
