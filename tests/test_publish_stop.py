"""Publishing landing files: offsets stay gapless when a batch stops halfway."""

import json

import pytest

from helpers import envelope
from rowtide.streaming import files_stream


def test_offsets_stay_gapless_after_a_stop_before_the_ledger(spark, tmp_path, monkeypatch):
    (tmp_path / "metadata").write_text(json.dumps({"id": "q"}))
    publisher = files_stream.TopicPublisher(str(tmp_path / "out"), str(tmp_path), partitions=2)

    def batch(n):
        text = "\n".join(envelope("c", f"u{i}", t=i) for i in range(8))
        return spark.createDataFrame([(f"/landing/{n}.jsonl", text)], "file_path string, text string")

    def stop(lines):
        raise RuntimeError("stopped")

    publisher(batch(0), 0)
    with monkeypatch.context() as patched:
        patched.setattr(files_stream.P, "rejected_lines", stop)
        with pytest.raises(RuntimeError):
            publisher(batch(1), 1)
    publisher(batch(1), 1)
    publisher(batch(1), 1)
    offsets = {}
    for r in publisher.topic(spark).collect():
        offsets.setdefault(r.log_partition, []).append(r.log_offset)
    assert sum(map(len, offsets.values())) == 16
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
