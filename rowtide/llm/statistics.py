"""Statistics of whole texts: shares of characters and words, repetition, lengths.

They are worked out for a whole Arrow column at a time on its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.words import LOWER, SPACE, hashes, mixed, text_slices, words

_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:?'\"-()"]] = True
_SIGN = ~(_LETTER | _DIGIT | _STOP | SPACE)

NAMES = (
    "log_words",
    "word_length",
    "upper",
    "digits",
    "stops",
    "signs",
    "beyond_ascii",
    "lines",
    "sign_words",
    "shouted_words",
    "long_words",
    "repeated_neighbours",
    "distinct_words",
    "commonest_word",
    "distinct_phrases",
    "distinct_lines",
    "worst_stretch_signs",
    "worst_stretch_repeats",
)
STRETCH = 50


def share_distinct(owner: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per owner: distinct keys, and the count of its commonest key."""
    if not len(keys):
        return np.zeros(n), np.zeros(n)
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])]))
    run = np.diff(np.append(first, len(keys)))
    commonest = np.zeros(n)
    np.maximum.at(commonest, owner[first], run)
    return np.bincount(owner[first], minlength=n).astype(float), commonest


def worst_stretch(flags: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Per text, the largest share of flagged words in any run of ``STRETCH`` words that begins at a multiple of it."""
    if not len(flags):
        return np.zeros(n)
    begin = np.searchsorted(owner, np.arange(n))
    stretch = (np.arange(len(owner)) - begin[owner]) // STRETCH
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (stretch[1:] != stretch[:-1])]))
    size = np.diff(np.append(first, len(owner)))
    worst = np.zeros(n)
    np.maximum.at(worst, owner[first], np.add.reduceat(flags.astype(float), first) / np.maximum(size, STRETCH // 2))
    return worst


def text_statistics(data: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """One row of ``NAMES`` per text."""
    n = len(text_ends) - 1
    starts, ends, counts = words(data, text_ends)
    owner = np.repeat(np.arange(n), counts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[text_ends]).astype(float)

    def in_words(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[ends] - total[starts]

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, n) / total_words

    size, total_words = np.maximum(np.diff(text_ends), 1), np.maximum(counts, 1)
    length, letters, upper, signs = ends - starts, in_words(_LETTER[data]), in_words(_UPPER[data]), in_words(_SIGN[data])
    keys = hashes(LOWER[data], starts, ends)
    same = np.zeros(len(keys), bool)
    same[1:] = (keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])
    distinct, commonest = share_distinct(owner, keys, n)
    phrase = mixed(keys[:-2] * np.uint64(3) + keys[1:-1] * np.uint64(5) + keys[2:] * np.uint64(7)) if len(keys) > 2 else keys[:0]
    inside = owner[: len(phrase)] == owner[len(owner) - len(phrase) :]
    phrases = np.maximum(counts - 2, 1)
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(text_ends[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_owner = np.searchsorted(text_ends, line_starts, side="right") - 1
    line_keys = hashes(data, line_starts, np.append(line_starts[1:], len(data)))
    lines = np.maximum(np.bincount(line_owner, minlength=n), 1)
    return np.column_stack(
        [
            np.log1p(counts),
            np.bincount(owner, length, n) / total_words,
            per_text(_UPPER[data]) / size,
            per_text(_DIGIT[data]) / size,
            per_text(_STOP[data]) / size,
            per_text(_SIGN[data]) / size,
            per_text(data >= 0x80) / size,
            per_text(data == 0x0A) / total_words,
            of_words(signs > 0),
            of_words((upper > 1) & (2 * upper >= letters)),
            of_words(length > 20),
            of_words(same),
            distinct / total_words,
            commonest / total_words,
            np.where(counts > 2, share_distinct(owner[: len(phrase)][inside], phrase[inside], n)[0] / phrases, 1.0),
            share_distinct(line_owner, line_keys, n)[0] / lines,
            worst_stretch(signs > 0, owner, n),
            worst_stretch(same, owner, n),
        ]
    )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` (an array in the order of ``NAMES``) of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(data, ends) for _, data, ends in text_slices(batch.column("text"))]
            flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
            stats = pa.FixedSizeListArray.from_arrays(pa.array(flat), len(NAMES)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), stats], ["doc_id", "stats"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, stats array<double>")
