"""Cut texts into words or pieces and hash them, a whole Arrow column at a time.

All work happens on the column's UTF-8 bytes with numpy, so a task handles
millions of words per second without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = (1 << 20) - 1  # several arrays of eight bytes per byte of text are held
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_PRIME, _PRIME_BASE = (1 << 31) - 1, 1_234_567_891
_prime_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_SUM_AT_ONCE = 1 << 24  # so many products below 2**40 can be summed in 64 bits


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column of about ``size`` bytes, never splitting a text.

    Yields the index of the first text, the bytes, and the texts' ends in them,
    with a leading 0. A null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def prime_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of another base and of its inverse, modulo a prime."""
    for k, base in enumerate((_PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME))):
        while len(_prime_powers[k]) < n:
            known = _prime_powers[k]
            _prime_powers[k] = np.concatenate([known, known * np.uint64(pow(base, len(known), _PRIME)) % np.uint64(_PRIME)])
    return _prime_powers[0][:n], _prime_powers[1][:n]


def prime_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range modulo a prime."""
    prime = np.uint64(_PRIME)
    up, down = prime_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, up[:-1], out=sums[1:])
    for a in range(1, len(sums), _SUM_AT_ONCE):
        part = sums[a : a + _SUM_AT_ONCE]
        part[0] += sums[a - 1]
        np.cumsum(part, out=part)
        part %= prime
    return (sums[ends] + prime - sums[starts]) % prime * down[starts] % prime


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal ranges have equal hashes.

    Sums modulo a power of two alone are equal for some regular patterns of two
    letters, whatever the base; the sums modulo a prime tell those apart.
    """
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    wide = (sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)
    return mixed(wide + mixed(prime_hashes(data, starts, ends)))


def words(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs without ASCII white space, and the number of such words in each text."""
    blank = SPACE[data]
    before = np.ones(len(data), bool)
    before[1:] = blank[:-1]
    before[text_ends[:-1][text_ends[:-1] < len(data)]] = True
    after = np.ones(len(data), bool)
    after[:-1] = before[1:]
    after[:-1] |= blank[1:]
    starts, ends = np.flatnonzero(~blank & before), np.flatnonzero(~blank & after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, text_ends))
