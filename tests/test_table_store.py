"""The stored table: net changes over a base, whatever is stopped, repeated or compacted on the way."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import envelope, rows_of, snapshot_df
from rowtide.operators import apply as A
from rowtide.sinks.commits import CommitLog
from rowtide.sinks.table_store import TableStore
from test_apply_rules import changes_of

LINES = [
    envelope("c", "a", "A"), envelope("u", "old", "O2", t=1), "no json", envelope("d", "gone", t=2),
    envelope("c", "gone", "back", t=3), envelope("d", "a", t=4), envelope("u", "a", "ignored", t=5), envelope("c", "b", "B", t=6),
]


class Stopped(Exception):
    """Stands in for a lost driver program."""


def stop_at(monkeypatch, kind, name, step):
    """Let the ``step``-th call stop the program before it does anything."""
    calls, real = [0], getattr(kind, name)

    def call(self, *args, **more):
        calls[0] += 1
        if calls[0] == step:
            raise Stopped
        return real(self, *args, **more)

    monkeypatch.setattr(kind, name, call)


def test_compaction_changes_no_row_and_removes_what_it_replaced(spark, tmp_path):
    start = snapshot_df(spark, ["old", "gone"])
    changes = changes_of(spark, LINES).persist()
    store = TableStore(spark, str(tmp_path), start)
    for k in range(1, 9):
        store.apply_batch("q", k, changes.where(F.col("arrival") == k), 1)
        if k in (2, 3, 6):
            before = rows_of(store.current())
            store.compact()
            assert rows_of(store.current()) == before
        store.apply_batch("q", k, changes.where(F.col("arrival") == k), 1)  # committed already
    assert rows_of(store.current()) == rows_of(A.apply_changes(start, changes))
    assert len(list((tmp_path / "bases").iterdir())) == 1
    assert len(list((tmp_path / "changes").iterdir())) == 2


def test_a_stopped_compaction_loses_nothing(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path), snapshot_df(spark, ["old"]))
    store.apply_batch("q", 0, changes_of(spark, LINES), len(LINES))
    before = rows_of(store.current())
    with monkeypatch.context() as patched:
        stop_at(patched, CommitLog, "add", 1)
        with pytest.raises(Stopped):
            store.compact()
    again = TableStore(spark, str(tmp_path), snapshot_df(spark, ["old"]))
    assert rows_of(again.current()) == before
    again.compact()
    assert rows_of(again.current()) == before
