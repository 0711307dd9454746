"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text of any length is first cut at boundaries that no token can cross: in
front of white space that follows something else. The tokenizer then meets each
distinct piece once and keeps its ids, so repeated words cost a table lookup,
and a very long text costs no more per character than a short one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.llm.words import BYTES_AT_ONCE, SPACE, hashes, text_slices

# How byte-level BPE vocabularies of this kind split a text before merging:
# contractions, words, numbers, other signs, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_PIECES = 300_000
PIECES_AT_ONCE = 1000
IDS_AT_ONCE = 1 << 18


@lru_cache(maxsize=2)
def rank_file_encoding(name: str, content: bytes):
    """The tiktoken encoding of a rank file (a base64 token and its rank per line)."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def spans(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` that begin at ``first``, end to end."""
    through = np.cumsum(count)
    return values[np.repeat(first - through + count, count) + np.arange(through[-1] if len(through) else 0)]


def can_end(data: np.ndarray) -> np.ndarray:
    """Where a character ends that is surely not white space.

    Some characters beyond ASCII are white space; none of them has two bytes
    of which the first is 0xC3 to 0xDF.
    """
    solid = ~SPACE[data] & (data < 0x80)
    solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    return solid


def piece_starts(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where a token must begin: at each text's start, and at white space after another character."""
    cut = np.zeros(len(data), bool)
    cut[1:] = SPACE[data[1:]] & can_end(data)[:-1]
    cut[text_ends[:-1][text_ends[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def safe_cuts(data: np.ndarray, size: int = BYTES_AT_ONCE) -> list[int]:
    """0, the length, and between them cuts about ``size`` bytes apart, each where a token must begin."""
    cuts, at = [0], size
    while at < len(data):
        window = data[at - 2 : at + size]
        begins = np.flatnonzero(SPACE[window[2:]] & can_end(window)[1:-1])
        if len(begins):
            cuts.append(at + int(begins[0]))
            at = cuts[-1]
        at += size
    return [*cuts, len(data)]


class PieceEncoder:
    """Encodes columns of texts, with a memory of pieces already seen.

    ``encode`` takes a list of texts and returns a list of id sequences;
    ``token_length`` holds the number of bytes of each id. The memory holds up
    to ``most_pieces`` pieces and then starts afresh.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], token_length: np.ndarray, most_pieces: int = MEMO_PIECES):
        self.encode, self.token_length, self.most_pieces = encode, token_length, most_pieces
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of pieces
        self.first = np.zeros(0, np.int64)  # where their ids begin in ids
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> None:
        """Encode the pieces that the memory lacks."""
        if len(self.known) > self.most_pieces:
            self.forget()
        fresh, at = np.unique(keys, return_index=True)
        place = np.searchsorted(self.known, fresh)
        new = place == len(self.known)
        new[~new] = self.known[place[~new]] != fresh[~new]
        fresh, at = fresh[new], at[new]
        if not len(fresh):
            return
        # Pieces between two boundaries can stand in one text without touching
        # each other's tokens. The others, at a text's start or end, stand alone.
        inner = SPACE[data[starts[at]]] & can_end(data)[ends[at] - 1]
        order = np.argsort(~inner, kind="stable")
        fresh, at, inner = fresh[order], at[order], int(inner.sum())
        length = ends[at] - starts[at]
        through = np.concatenate([[0], np.cumsum(length)])
        joined = spans(data, starts[at], length).tobytes()
        cuts = [*through[:inner:PIECES_AT_ONCE].tolist(), *through[inner:].tolist()]
        found = self.encode([joined[a:b].decode() for a, b in zip(cuts, cuts[1:])])
        flat = np.concatenate([np.array(ids, np.int32) for ids in found])
        last = np.searchsorted(np.cumsum(self.token_length[flat]), through[1:]) + 1
        count = np.diff(last, prepend=0)
        known = np.concatenate([self.known, fresh])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.first = np.concatenate([self.first, len(self.ids) + last - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.ids = np.concatenate([self.ids, flat])

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of the column: the ids of its texts end to end, and the number of ids of each text."""
        for _, data, text_ends in text_slices(texts):
            cuts = safe_cuts(data)  # a slice longer than usual is a single text
            parts = [self.encode_part(data[a:b], np.clip(text_ends, a, b) - a) for a, b in zip(cuts, cuts[1:])]
            yield np.concatenate([ids for ids, _ in parts]), sum(count for _, count in parts)

    def encode_part(self, data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = piece_starts(data, text_ends)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(text_ends) - 1, np.int64)
        ends = np.append(starts[1:], len(data))
        keys = hashes(data, starts, ends)
        self.learn(data, starts, ends, keys)
        at = np.searchsorted(self.known, keys)
        count = self.count[at]
        ids = spans(self.ids, self.first[at], count)
        before = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, text_ends)]
        return ids, np.diff(before)


@lru_cache(maxsize=1)
def rank_file_encoder(name: str, content: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that its memory serves all tasks that run there."""
    encoding = rank_file_encoding(name, content)
    return PieceEncoder(lambda texts: [encoding.encode_ordinary(t) for t in texts], np.diff(token_bytes(name, content)[1]))


def id_lists(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """The texts' ids as one Arrow column of lists."""
    ids = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int32)
    counts = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids, pa.int32()))


def read_rank_file(path: str) -> tuple[str, bytes]:
    """Name and content of a local rank file; it is under a few MB and travels with the tasks."""
    with open(path, "rb") as file:
        return os.path.basename(path), file.read()


def encode_column(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add ``ids``, the token ids of each whole text, to the rows of ``docs``.

    A null or empty text has no ids. A column of that name is replaced, all
    others stay as they are, and rows that repeat stay repeated. Special tokens
    are not recognised: their strings are ordinary text.
    """
    vocabulary = read_rank_file(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_file_encoder(*vocabulary)
        for batch in batches:
            first = 0
            for part in encoder(batch.column("_text")):
                rows = batch.slice(first, len(part[1])).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rows, id_lists([part])], [*batch.schema.names[:-1], ids])
                first += len(part[1])

    kept = [c for c in docs.columns if c != ids]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias("_text"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return source.mapInArrow(run, schema)


def decode_column(encoded: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``, the raw bytes that each row's ids stand for; null ids give no bytes."""
    vocabulary = read_rank_file(rank_file)

    @F.arrow_udf(T.BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        tokens, offsets = token_bytes(*vocabulary)
        column = column.cast(pa.large_list(pa.int32()))
        flat = column.flatten().to_numpy(zero_copy_only=False)
        count = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        row_ids, ends, parts, done = np.cumsum(count), np.zeros(len(count) + 1, np.int64), [tokens[:0]], 0
        for a in range(0, len(flat), IDS_AT_ONCE):
            ids = flat[a : a + IDS_AT_ONCE]
            length = offsets[ids + 1] - offsets[ids]
            parts.append(spans(tokens, offsets[ids], length))
            through = np.concatenate([[0], np.cumsum(length)]) + done
            done = through[-1]
            first, last = np.searchsorted(row_ids, [a + 1, a + len(ids) + 1])  # the rows that end here
            ends[first + 1 : last + 1] = through[row_ids[first:last] - a]
        data = np.concatenate(parts)
        binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return binary.cast(pa.binary())

    return encoded.withColumn(decoded, decode(F.col(ids)))


@lru_cache(maxsize=2)
def token_bytes(name: str, content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end in id order, and where each begins."""
    encoding = rank_file_encoding(name, content)
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.max_token_value + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
