"""Exact duplicates by an extendible-hash index kept in shared files.

Texts are hashed to 64-bit keys. Each task owns a share of the keys and takes
its texts in ascending order of the key, so that Spark's sort, which spills,
holds the texts and the task only those of one key: they stand in one chain and
are told apart by their bytes. Of a finished chain only digests remain, in an
extendible hash table: a bucket that grows too full is split in two, and the
directory of buckets doubles when it has no room for the new one. A table is
written after ``SEGMENT_KEYS`` keys and the next one begins, so an owner's
memory doesn't grow with its share.

Copies that one input task reads are merged before the shuffle, so a text that
a third of all documents share reaches its owner as one row per input task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.session import new_work_dir

BUCKET_KEYS = 512
MOST_BITS = 20  # the directory stops doubling here; buckets then grow instead
SEGMENT_KEYS = 1 << 18
HELD_BYTES = 64 << 20
HOT_SHARE = 1000  # a text is hot when at least one in so many rows has it, so there are at most so many hot texts
INDEX = "bucket bigint, depth int, key bigint, text_sha256 string, keep_id bigint, group_size bigint"
ARROW_INDEX = pa.schema(
    [
        ("bucket", pa.int64()),
        ("depth", pa.int32()),
        ("key", pa.int64()),
        ("text_sha256", pa.string()),
        ("keep_id", pa.int64()),
        ("group_size", pa.int64()),
    ]
)


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


@dataclass
class Bucket:
    low_bits: int = 0  # shared by all its keys
    depth: int = 0  # how many bits that are
    chains: dict[int, list[list]] = field(default_factory=dict)  # key -> [text or its digest, smallest id, copies]


class ExtendibleHash:
    """Chains by key. ``directory[low bits of the key]`` is the bucket that holds it."""

    def __init__(self, bucket_keys: int = BUCKET_KEYS):
        self.bucket_keys, self.directory, self.keys = bucket_keys, [Bucket()], 0

    def chain(self, key: int) -> list[list]:
        """The chain of ``key``, a new one if there is none yet."""
        bucket = self.directory[key & (len(self.directory) - 1)]
        found = bucket.chains.get(key)
        if found is None:
            found = bucket.chains[key] = []
            self.keys += 1
            while len(bucket.chains) > self.bucket_keys and bucket.depth < MOST_BITS:
                self.split(bucket)
                bucket = self.directory[key & (len(self.directory) - 1)]
        return found

    def split(self, bucket: Bucket) -> None:
        """Move the keys with the next bit set into a bucket of their own."""
        if 1 << bucket.depth == len(self.directory):
            self.directory += self.directory
        bit = 1 << bucket.depth
        bucket.depth += 1
        other = Bucket(bucket.low_bits | bit, bucket.depth, {k: c for k, c in bucket.chains.items() if k & bit})
        bucket.chains = {k: c for k, c in bucket.chains.items() if not k & bit}
        for place in range(other.low_bits, len(self.directory), bit << 1):
            self.directory[place] = other

    def buckets(self) -> Iterator[Bucket]:
        """Each bucket once."""
        return (bucket for place, bucket in enumerate(self.directory) if place == bucket.low_bits)


def count_text(chain: list[list], text: bytes, doc_id: int | None, copies: int) -> None:
    """Add copies of a text to the chain of its key."""
    for entry in chain:
        if entry[0] == text:
            entry[1] = min((i for i in (entry[1], doc_id) if i is not None), default=None)
            entry[2] += copies
            return
    chain.append([text, doc_id, copies])


def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different text among those read together (about ``HELD_BYTES``)."""
    seen, held = ExtendibleHash(), 0
    for batch in batches:
        for key, text, doc_id in zip(batch.column("key").to_pylist(), batch.column("body").to_pylist(), batch.column("doc_id").to_pylist()):
            count_text(seen.chain(key), text, doc_id, 1)
        held += batch.nbytes
        if held > HELD_BYTES:
            yield from entries(seen)
            seen, held = ExtendibleHash(), 0
    yield from entries(seen)


def entries(table: ExtendibleHash) -> Iterator[pa.RecordBatch]:
    for bucket in table.buckets():
        rows = [(key, *entry) for key, chain in bucket.chains.items() for entry in chain]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int64()))],
                ["key", "body", "doc_id", "copies"],
            )


def own_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the index of the keys that this task owns, whose rows come in order of the key."""
    table, last, chain = ExtendibleHash(), None, []
    for batch in batches:
        for key, *copy in zip(*(batch.column(c).to_pylist() for c in ("key", "body", "doc_id", "copies"))):
            if key != last:
                finish(chain)
                if table.keys >= SEGMENT_KEYS:
                    yield from index_rows(table)
                    table = ExtendibleHash()
                last, chain = key, table.chain(key)
            count_text(chain, *copy)
    finish(chain)
    yield from index_rows(table)


def finish(chain: list[list]) -> None:
    """Put digests in place of the texts of a chain that is complete."""
    for entry in chain:
        entry[0] = hashlib.sha256(entry[0]).hexdigest()


def index_rows(table: ExtendibleHash) -> Iterator[pa.RecordBatch]:
    for bucket in table.buckets():
        rows = [(bucket.low_bits, bucket.depth, key, *entry) for key, chain in bucket.chains.items() for entry in chain]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), ARROW_INDEX)], schema=ARROW_INDEX)


def write_index(docs: DataFrame, path: str) -> None:
    """Index all texts of ``docs`` (``doc_id``, ``text``) under ``path``, in the columns of ``INDEX``."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("body")).select(
        F.xxhash64("body").alias("key"), F.col("body").cast("binary").alias("body"), "doc_id"
    )
    merged = keyed.mapInArrow(merge_copies, "key bigint, body binary, doc_id bigint, copies bigint")
    merged.repartition("key").sortWithinPartitions("key").mapInArrow(own_keys, INDEX).write.parquet(path)


def new_index(docs: DataFrame) -> DataFrame:
    """Index ``docs`` in a new shared folder and read the entries back."""
    path = new_work_dir(docs.sparkSession, "text-index")
    write_index(docs, path)
    return docs.sparkSession.read.parquet(path).select("text_sha256", "keep_id", "group_size")


def mark_duplicates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per row of ``docs``: ``row`` (a struct of the columns in ``keep``), ``doc_id``, ``keep_id``, ``group_size`` and ``text_sha256``.

    Texts are equal when they differ in ASCII white space between words only; a
    null text is an empty one. ``keep_id`` is the smallest ``doc_id`` of the
    group, null if it has none. An empty table gives an empty result.

    Rows find their text's entry by its digest. The few hot texts' entries are
    broadcast, and their rows are spread over all tasks of the join for the rest.
    """
    index = new_index(docs)
    total = index.agg(F.sum("group_size")).first()[0] or 0
    is_hot = F.col("group_size") * HOT_SHARE >= total
    hot = index.where(is_hot).select("text_sha256", F.struct("keep_id", "group_size").alias("hot"))
    rest = index.where(~is_hot).select(F.col("text_sha256").alias("wanted"), F.struct("keep_id", "group_size").alias("entry"))
    carried = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")] if keep else []
    rows = docs.select(*carried, F.col("doc_id").cast("long").alias("doc_id"), F.sha2(normalised(), 256).alias("text_sha256"))
    rows = rows.join(F.broadcast(hot), "text_sha256", "left")
    elsewhere = F.concat(F.lit("hot "), F.coalesce("doc_id", F.lit(0)).cast("string"))  # no digest looks like this
    found = rows.withColumn("wanted", F.when(F.col("hot").isNull(), F.col("text_sha256")).otherwise(elsewhere)).join(rest, "wanted", "left")
    entry = F.coalesce("hot", "entry")
    return found.select(
        "text_sha256", *["row"] * bool(keep), "doc_id", entry["keep_id"].alias("keep_id"), entry["group_size"].alias("group_size")
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per different text, with all its columns: the one with the smallest ``doc_id``.

    Text and id together are the key of the join, so copies of one text with
    ids of their own are spread over its tasks.
    """

    def place(doc_id: str) -> Column:
        return F.concat("text_sha256", F.lit(" "), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))

    first = new_index(docs).select(place("keep_id").alias("place"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.sha2(normalised(), 256).alias("text_sha256"), F.col("doc_id").cast("long").alias("_id"))
    kept = rows.select("row", place("_id").alias("place")).join(first, "place", "left_semi")
    return kept.dropDuplicates(["place"]).select("row.*")  # rows may share an id
