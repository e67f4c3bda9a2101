"""Words, shingles and 64-bit hashes of whole texts, one Arrow batch at a time.

A word is a run of bytes that are not separators, so every non-ASCII character
belongs to a word.  Hashes depend on the words alone: the same words give the
same hash in every task, document and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text handled at once inside a task; a longer document is handled alone.
CHUNK_BYTES = 1 << 18

#: Space, and tab to carriage return.
WHITESPACE = bytes([32, 9, 10, 11, 12, 13])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: a hash and a byte position for each word, and
    for each text the index of its first word (one more entry at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 2 * CHUNK_BYTES:
            _powers[int(base)] = known
    return known[:n]


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Hash value of each byte: 0 for separators, A-Z like a-z if ``lower``."""
    table = _BYTE_VALUES.copy()
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def text_chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts hold about :data:`CHUNK_BYTES`."""
    sizes = np.cumsum(text_sizes(batch.column(column)))
    begin = 0
    while begin < batch.num_rows:
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES, "right")))
        yield batch.slice(begin, end - begin)
        begin = end
    pa.default_memory_pool().release_unused()


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; a null text has none."""
    import pyarrow.compute as pc

    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text begins (plus the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Find and hash the words of every text (a null text has none)."""
    data, bounds = text_bytes(texts)
    values = table[data]
    is_word = values != 0
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = is_word[edges]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), starts, first)
    values *= _power(_STEP, len(data))
    hashes = np.add.reduceat(values, starts) * _power(_STEP_INVERSE, len(data))[starts]
    return Words(mix(hashes), starts, first)


def hash_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of
    each run's first word."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n - size + 1, dtype=np.uint64)
    for i in range(size):
        total *= _STEP
        total += words.hashes[i:n - size + 1 + i]
    inside = np.ones(n - size + 1, dtype=bool)
    for i in range(1, size):
        edges = words.first[1:-1] - i
        inside[edges[(edges >= 0) & (edges < len(inside))]] = False
    at = np.flatnonzero(inside)
    return mix(total[at]), at


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text, sorted within the text,
    and where each text's set begins (plus the end).

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    hashes, at = hash_windows(words, size)
    cuts = np.searchsorted(at, words.first)
    counts = np.diff(words.first)
    sets = []
    for i, n in enumerate(counts):
        if n >= size:
            own = np.sort(hashes[cuts[i]:cuts[i + 1]])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            own = Words(words.hashes[words.first[i]:words.first[i + 1]], None, np.array([0, n]))
            sets.append(hash_windows(own, int(n))[0])
        else:
            sets.append(hashes[:0])
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int64)
    return (np.concatenate(sets) if sets else hashes[:0]), bounds
