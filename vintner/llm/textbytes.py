"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Python tasks of this package receive Arrow batches.  Splitting and hashing
words text by text in Python would dominate them, so the functions here work
on the byte buffer of a whole slice of rows: a byte table says which bytes
belong to words, and every word gets a 64-bit hash of its lower-cased bytes.
Bytes of multi-byte characters are 0x80 and above, so ASCII separators never
cut a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15

#: Words are runs of anything but blanks (space, tab to carriage return).
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of digits, letters and any character outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that sums of results behave like sums of random numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(1024)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts take about ``limit`` bytes together; a longer text stands alone."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offset of each row in them; null texts are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if column.offset:
        column = pa.concat_arrays([column.slice(0, 0), column])
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """``hashes[first[i]:first[i + 1]]`` are the words of row ``i``; starts and ends are byte positions."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """The words of every row: maximal runs of bytes for which ``inside`` holds."""
    member = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a row's end is a word's end
    before = np.concatenate(([False], member[:-1])) if len(member) else member
    after = np.concatenate((member[1:], [False])) if len(member) else member
    starts = np.flatnonzero(member & (~before | edge[:-1]))
    ends = np.flatnonzero(member & (~after | edge[1:])) + 1
    return Words(hash_runs(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run's bytes with A-Z lower-cased; runs may be empty and must not overlap."""
    global _POWERS
    sizes = ends - starts
    if not len(sizes):
        return np.zeros(0, np.uint64)
    if sizes.max() > len(_POWERS):
        _POWERS = powers(int(sizes.max()) * 2)
    upto = np.cumsum(sizes)
    within = np.arange(upto[-1]) - np.repeat(upto - sizes, sizes)
    values = _BYTE_VALUE[_LOWER[data[within + np.repeat(starts, sizes)]]] * _POWERS[within]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix(sums[upto] - sums[upto - sizes] + sizes.astype(np.uint64))


def row_numbers(first: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ngrams(words: Words, n: int, short_whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words and their row offsets.

    With ``short_whole``, a row of fewer words (but not none) gives its whole sequence as one n-gram.
    """
    counts = np.diff(words.first)
    full = np.maximum(counts - n + 1, 0)
    short = (counts > 0) & (counts < n) if short_whole else np.zeros(len(counts), bool)
    made = full + short
    first = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], made)
    weights = powers(n + 1)
    total = np.zeros(len(at), np.uint64)
    last = max(len(words.hashes) - 1, 0)
    left = np.minimum(np.repeat(counts, made), n)
    for k in range(n):
        here = words.hashes[np.minimum(at + k, last)] * weights[k + 1] if len(at) else total
        total += np.where(k < left, here, np.uint64(0))
    return mix(total + left.astype(np.uint64)), first
