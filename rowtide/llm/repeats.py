"""Find passages in which a text repeats a sequence of words over and over.

A run is a stretch of words with a smallest period q: words q apart are equal,
the stretch has at least 12 words and two whole periods, and no neighbouring
word extends it. In a run every word comes back within the run, so a word that
occurs only once in a segment of text can't be part of one. Such words split the
segment, the parts are looked at again, and so on until no word splits them. All
texts of a column are split at once, and ordinary prose mostly falls apart.

What survives is scanned by lags. A run with period q holds two places q apart
that are multiples of q, so for each lag it is enough to compare the words at
its multiples: about n log n pairs for n words. A longer lag within a known run, a
period away from its ends or at a multiple of its period, would again give that
run's own repetition; such pairs are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.llm.words import text_slices, words

LEAST_WORDS = 12
MOST_ROUNDS = 100  # splitting only saves work: stopping early changes no result
RESULTS = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def repeating_segments(words: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments in which every word occurs twice or more.

    ``words`` holds the word numbers of all texts, end to end; ``text_ends`` the
    texts' ends with a leading 0.
    """
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    earlier, later = np.full(len(words), -1), np.full(len(words), len(words))
    earlier[order[1:][same]], later[order[:-1][same]] = order[:-1][same], order[1:][same]
    starts, ends = text_ends[:-1], text_ends[1:]
    for _ in range(MOST_ROUNDS):
        long = ends - starts >= LEAST_WORDS
        starts, ends = starts[long], ends[long]
        sizes = ends - starts
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        stays = (earlier[places] >= np.repeat(starts, sizes)) | (later[places] < np.repeat(ends, sizes))
        if stays.all():
            break
        # A stretch of staying words ends at a word that goes and at its segment's end.
        first = np.zeros(len(places), bool)
        first[np.cumsum(sizes) - sizes] = True
        opens, closes = stays & first, stays.copy()
        opens[1:] |= stays[1:] & ~stays[:-1]
        closes[:-1] &= ~stays[1:] | first[1:]
        starts, ends = places[opens], places[closes] + 1
    return starts, ends


def equal_stretch(words: np.ndarray, at: int, lag: int, low: int) -> tuple[int, int]:
    """The longest range around ``at``, from ``low`` on, whose words equal those ``lag`` further on."""
    end, step, most = at + 1, 16, len(words) - lag
    while end < most:
        other = np.flatnonzero(words[end : min(end + step, most)] != words[end + lag : min(end + step, most) + lag])
        if len(other):
            end += int(other[0])
            break
        end, step = min(end + step, most), step * 2
    start, step = at, 16
    while start > low:
        first = max(start - step, low)
        other = np.flatnonzero(words[first:start] != words[first + lag : start + lag])
        if len(other):
            start = first + int(other[-1]) + 1
            break
        start, step = first, step * 2
    return start, end


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of one segment as (start, length, period), by start and period."""
    found: list[tuple[int, int, int]] = []
    inside = np.full(len(words), -1)  # the latest run that covers a word
    firsts, lasts, periods = np.zeros((3, len(words)), np.int64)  # of the runs found
    for lag in range(1, len(words) // 2 + 1):
        grid = words[::lag]
        hits = np.flatnonzero(grid[1:] == grid[:-1])
        if not len(hits):
            continue
        if found:
            run = inside[hits * lag]
            first, last, period = firsts[run], lasts[run], periods[run]
            margin = np.where(lag % np.maximum(period, 1) == 0, 0, period)
            hits = hits[(run < 0) | (hits * lag - margin < first) | ((hits + 1) * lag + margin > last)]
        through = 0
        for at in (hits * lag).tolist():
            if at < through:
                continue  # within the last stretch of equal words
            start, end = equal_stretch(words, at, lag, through)
            through = end
            if end - start < max(lag, LEAST_WORDS - lag) or has_shorter_period(words[start : end + lag], lag):
                continue
            inside[start : end + lag] = len(found)
            firsts[len(found)], lasts[len(found)], periods[len(found)] = start, end + lag - 1, lag
            found.append((start, end + lag - start, lag))
    return sorted(found, key=lambda run: (run[0], run[2]))


def has_shorter_period(run: np.ndarray, period: int) -> bool:
    """Whether a divisor of ``period`` is a period too; any shorter period of so long a run is one."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            part = period // factor
            if np.array_equal(run[: period - part], run[part:period]) and np.array_equal(run[:part], run[period : period + part]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def find_in_slice(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, list[list[tuple[int, int, int]]], list[str]]:
    """Per text: the number of words, its runs, and its words without repetitions."""
    starts, ends, counts = words(data, text_ends)
    raw = data.tobytes()
    spelled = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    word_ends = np.concatenate([[0], np.cumsum(counts)])
    # Words of different texts get different numbers.
    numbers = pd.factorize(np.array([*spelled, None], object)[:-1])[0].astype(np.int64)
    text_of = np.repeat(np.arange(len(counts)), counts)
    numbers = numbers + text_of * (len(numbers) + 1)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in counts]
    stays = np.ones(len(numbers), bool)
    for first, last in zip(*repeating_segments(numbers, word_ends)):
        text = text_of[first]
        for start, length, period in runs_of(numbers[first:last]):
            runs[text].append((int(first - word_ends[text]) + start, length, period))
            stays[first + start + period : first + start + length] = False
    texts = [
        b" ".join(spelled[a:b] if stays[a:b].all() else [spelled[k] for k in (np.flatnonzero(stays[a:b]) + a).tolist()]).decode()
        for a, b in zip(word_ends.tolist(), word_ends[1:].tolist())
    ]
    return counts, runs, texts


def find_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to each row.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists
    every run by start, then period. ``collapsed`` is the text's words joined by
    one space, without those that come after the first period of a run. A null
    or empty text has no words, no runs and an empty ``collapsed``. Columns of
    the same names are replaced, rows that repeat stay repeated, and an empty
    table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, text_ends in text_slices(batch.column("_text")):
                counts, runs, collapsed = find_in_slice(data, text_ends)
                flat = np.array([r for text in runs for r in text], np.int64).reshape(-1, 3)
                ends = np.concatenate([[0], np.cumsum([len(text) for text in runs])])
                structs = pa.StructArray.from_arrays([pa.array(flat[:, k].copy()) for k in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.slice(at, len(counts)).columns[:-1],
                        pa.array(counts, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                        pa.array(collapsed, pa.string()),
                    ],
                    [*batch.schema.names[:-1], *added.names],
                )

    added = T.StructType.fromDDL(RESULTS)
    source = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added.names], F.col(f"`{text}`").alias("_text"))
    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], *added.fields]))
