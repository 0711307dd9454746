"""Store token ids in as few bits as the vocabulary needs.

A stored corpus is a folder with two Parquet tables:

* ``blocks``: runs of whole documents in ascending ``doc_id``. A row has the
  documents' ids and lengths, the number of token ids before it in its part,
  and all token ids packed at ``width`` bits each. The place of any document's
  bits follows from the lengths, so a reader unpacks what it wants with numpy.
* ``parts``: one row per written part, with the number of token ids before it.

``first_doc`` and ``last_doc`` let a reader skip blocks without opening them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.bpe import PieceEncoder

BLOCKS = """part int, before bigint, first_doc bigint, last_doc bigint, doc_ids array<bigint>,
            lengths array<bigint>, width int, bits binary"""


def pack(ids: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each id, one after the other."""
    raw = np.ascontiguousarray(ids, ">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return raw[:, 4 - width // 8 :].tobytes()
    return np.packbits(np.unpackbits(raw, axis=1)[:, 32 - width :]).tobytes()


def unpack(bits: bytes, width: int, count: int, first: int = 0) -> np.ndarray:
    """``count`` ids from the ``first`` on."""
    begin, end = first * width, (first + count) * width
    raw = np.frombuffer(bits, np.uint8, -(-end // 8) - begin // 8, begin // 8)
    out = np.zeros((count, 4), np.uint8)
    if width % 8 == 0:
        out[:, 4 - width // 8 :] = raw.reshape(count, -1)
    else:
        flat = np.unpackbits(raw)[begin % 8 :][: count * width].reshape(count, width)
        out[:] = np.packbits(np.pad(flat, ((0, 0), (32 - width, 0))), axis=1)
    return out.view(">u4").ravel().astype("<u4")


def read_tokenizer(content: str):
    """A tokenizer of the tokenizers library, to which the strings of special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=1)
def tokenizer_encoder(content: str) -> tuple[PieceEncoder, int]:
    """The encoder of a tokenizer file and the bits that its largest id needs; one per Python worker."""
    tokenizer = read_tokenizer(content)
    size = tokenizer.get_vocab_size()
    length = np.array([len(tokenizer.id_to_token(i) or "") for i in range(size)])  # a character stands for a byte

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return PieceEncoder(encode, length, most_pieces=1_500_000), (size - 1).bit_length()


def write_packed(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of every row and store the ids in ``path``, in ascending ``doc_id``.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library. Each
    document ends with ``end_id``; a null or empty text is that id alone. Null
    ids come first, rows with equal ids lie side by side. An empty table gives an
    empty corpus. Columns other than ``doc_id`` and ``text`` are not stored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = tokenizer_encoder(content)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, done = batch.column("doc_id"), 0
            for ids, counts in encoder(batch.column("text")):
                ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
                docs = doc_ids.slice(done, len(counts))
                known = docs.drop_null()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": part,
                            "before": before,
                            "first_doc": known[0].as_py() if len(known) else None,
                            "last_doc": known[-1].as_py() if len(known) else None,
                            "doc_ids": docs.to_pylist(),
                            "lengths": counts.tolist(),
                            "width": width,
                            "bits": pack(ids, width),
                        }
                    ],
                    schema=arrow_schema,
                )
                done += len(counts)
                before += len(ids)

    arrow_schema = pa.schema(
        [
            ("part", pa.int32()),
            ("before", pa.int64()),
            ("first_doc", pa.int64()),
            ("last_doc", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            ("width", pa.int32()),
            ("bits", pa.binary()),
        ]
    )
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    blocks = docs.sparkSession.read.parquet(f"{path}/blocks")
    ends = blocks.groupBy("part").agg(F.max(F.col("before") + F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    ends.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start")).write.parquet(f"{path}/parts")


def read_packed(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. With
    ``first_doc`` or ``last_doc``, only blocks that can hold such documents are
    read, and only those documents returned.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if first_doc is not None:
        blocks = blocks.where(F.col("last_doc") >= first_doc)
    if last_doc is not None:
        blocks = blocks.where(F.col("first_doc") <= last_doc)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                lengths = batch.column("lengths")[k].values.to_numpy(zero_copy_only=False)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                ids = unpack(batch.column("bits")[k].as_buffer(), batch.column("width")[k].as_py(), int(ends[-1]))
                start = batch.column("start")[k].as_py() + ends[:-1]
                binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values, pa.array(start, pa.int64()), pa.array(lengths, pa.int64()), binary.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(F.broadcast(spark.read.parquet(f"{path}/parts")), "part").select(
        (F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "width", "bits"
    )
    docs = placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
    if first_doc is not None:
        docs = docs.where(F.col("doc_id") >= first_doc)
    if last_doc is not None:
        docs = docs.where(F.col("doc_id") <= last_doc)
    return docs
