"""Vectorised word hashing shared by the operators that work on word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Every word becomes a 64-bit
hash, computed for a whole Arrow column at a time with NumPy; the same word
hashes alike in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES, _CHUNK_ROWS = 1 << 19, 1_000
_BASE = 0x9E3779B97F4A7C55
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


Batches = Iterator[pa.RecordBatch]


def free_memory() -> None:
    """Give memory that Arrow and NumPy no longer use back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``run``, after which a task's free memory goes back to the system.

    Spark keeps idle Python workers, and what they hold on to is missing elsewhere on the machine.
    """

    def tidied(batches: Batches) -> Batches:
        yield from run(batches)
        free_memory()

    return tidied


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, _CHUNK_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


def text_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about half a megabyte.

    Yields the lower-cased bytes of the run and the row boundaries in them.
    Null counts as empty. A longer single text makes a run of its own.
    """
    for i in range(0, len(texts), _CHUNK_ROWS):
        yield from _bytes_of(texts.slice(i, _CHUNK_ROWS))


def _bytes_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + _CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _LOWER[data[bounds[first] : bounds[last]]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends in one run of rows.

    ``between`` tells for each byte value whether it separates words.
    """
    n = len(data)
    solid = np.empty(n + 2, bool)
    solid[0] = solid[-1] = False
    np.logical_not(between[data], out=solid[1:-1])
    begins = solid[1:-1] & ~solid[:-2]
    inner = bounds[(bounds > 0) & (bounds < n)]
    begins[inner] = solid[1:-1][inner]
    starts = np.flatnonzero(begins)
    ends_mask = solid[1:-1] & ~solid[2:]
    ends_mask[inner - 1] = solid[1:-1][inner - 1]
    return starts, np.flatnonzero(ends_mask) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words between the given places.

    A word's bytes are the coefficients of a polynomial modulo 2**64; prefix
    sums give all of them without a loop over words.
    """
    n = len(data)
    terms = (data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n + 1)[:n]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in one run of rows, and each row's boundaries in them."""
    starts, ends = word_bounds(data, bounds)
    return hash_words(data, starts, ends), np.searchsorted(starts, bounds)


def row_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each row in turn."""
    for data, bounds in text_chunks(texts):
        hashes, at = word_hashes(data, bounds)
        for i in range(len(at) - 1):
            yield hashes[at[i] : at[i + 1]]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    Fewer words make one run; no words make an empty set.
    """
    if not len(words):
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    n = len(words) - width + 1
    rolled = np.zeros(n, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(_BASE) + words[i : i + n]
    return np.unique(mix(rolled + np.uint64(width)))
