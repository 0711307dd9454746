"""The operators applied to a folder of stored tables (``<name>.parquet`` each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rowtide
from rowtide.llm import bpe, embeddings, exact, licenses, mixing, packed, pages, quality, repeats, sharding, toxicity
from rowtide.session import new_work_dir


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver program found it."""
    folder = os.path.dirname(os.path.dirname(os.path.abspath(rowtide.__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, paths)])


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixing.mix(table(spark, tables_dir, "documents"), keep=["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of each document in a uniform shuffle into 16 shards of equal row counts."""
    docs = table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    dealt = sharding.shuffle_to_shards(docs, keep=docs.columns)
    return dealt.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_column(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_column(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids, read them back and return each one's place and checksum."""
    path = new_work_dir(spark, "packed-tokens")
    packed.write_packed(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return packed.read_packed(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def held_out(doc_id: str, parts: int, part: int):
    """Whether a document is kept from training: the part of its id's checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learnt from two thirds of the labels."""
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    scores = quality.score_quality(table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the row that stays of all documents with its text."""
    marked = exact.mark_duplicates(table(spark, tables_dir, "documents"), keep=[])
    return marked.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document, learnt from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0))
    scores = toxicity.score_toxicity(table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's links to vectors with a cosine of 0.9 or more, and its group."""
    found = embeddings.near_duplicates(table(spark, tables_dir, "embeddings"), least=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


# Names of licences whose places are always reported, and the licences that they stand for.
LICENSE_NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or is under, and how surely it is under one."""
    found = licenses.find_licenses(table(spark, tables_dir, "documents"), LICENSE_NAMES, keep=["doc_id"])
    starts = F.transform("names", lambda d: d["start"])
    joined = lambda detections: F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")
    return found.withColumn("names", F.filter("found", lambda d: d["phrase"])).select(
        "row.doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined("names").alias("base_labels"),
        joined("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda d: d["strength"])), F.lit(0.0)).alias("score"),
    )


def report_runs(docs: DataFrame) -> DataFrame:
    """The longest repetition in each document, and digests of all repetitions and of the text without them."""
    found = repeats.find_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
