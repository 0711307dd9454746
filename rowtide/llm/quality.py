"""Quality classifier: boosted trees over statistics of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import boosting
from rowtide.llm.statistics import NAMES, document_statistics, text_statistics
from rowtide.llm.words import text_slices
from rowtide.session import checkpoint_root

TRAINING_ROWS = 50_000


def fit_quality(stats: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> boosting.Trees:
    """Fit the trees to labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). If it has more than
    ``training_rows`` usable rows, a random sample of about that size is used.
    Rows with a null id or label are left out.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, training_rows / max(1, usable.count()))
    picked = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < share * 1_000_000
    rows = stats.join(usable.where(picked), "doc_id").select("stats", "quality", "doc_id").orderBy("doc_id").limit(2 * training_rows).collect()
    features = np.array([r["stats"] for r in rows]).reshape(len(rows), len(NAMES))
    return boosting.fit(features, np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Only ``text`` is looked at. A null text is scored as an empty one, repeated
    rows get equal scores. Without labels of both classes every row gets the
    share of good labels.
    """
    checkpoint_root(docs.sparkSession)
    stats = document_statistics(docs).checkpoint()  # a few numbers per document: texts are read once
    trees = fit_quality(stats, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.probability(features))], ["doc_id", "score"])

    return stats.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns; texts are not shuffled."""
    trees = fit_quality(document_statistics(docs), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, ends in text_slices(batch.column("_text")):
                good = trees.probability(text_statistics(data, ends)) >= least
                yield batch.slice(first, len(good)).filter(pa.array(good)).drop_columns("_text")

    return docs.withColumn("_text", F.col("text")).mapInArrow(run, docs.schema)
