"""Side tables last from run to run: a rerun adds no second copy, another batch is added."""

from rowtide.sinks import files as W


def test_a_rerun_replaces_only_its_own_batches(spark, tmp_path):
    path = str(tmp_path / "errors")

    def run(*rows):
        W.append_batches(spark.createDataFrame(rows, "batch_id long, reason string"), path)
        return sorted(tuple(r) for r in W.newest_batches(spark, path, ["batch_id"]).collect())

    run((1, "a"), (1, "b"), (2, "c"))
    assert run((2, "c")) == [(1, "a"), (1, "b"), (2, "c")]
    assert run((1, "b"), (3, "d")) == [(1, "b"), (2, "c"), (3, "d")]
