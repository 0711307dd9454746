"""From raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. It is written as
Parquet and read again as the next stage's documents, so a stage that loses
executors repeats only its own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import bpe, exact, mixing, near, quality
from rowtide.llm.queries import find_package, table, tokenizer_file
from rowtide.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    find_package(spark)
    return quality.drop_poor(docs, table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    find_package(spark)
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by similarity (five-word shingles, 0.8 or more)."""
    find_package(spark)
    return near.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by the weights of their sources; a scarce source's documents come up to three times."""
    return mixing.mixed_rows(mixing.mix(docs, keep=docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn each text into token ids."""
    find_package(spark)
    encoded = bpe.encode_column(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs, folder = table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
