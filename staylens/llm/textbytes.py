"""Vectorised hashing of words, word shingles and byte windows in Arrow batches.

Everything works on the UTF-8 bytes of many texts laid back to back, so one
numpy pass serves a whole batch. Words are maximal runs of bytes other than
space, tab, newline, vertical tab, form feed and carriage return; ASCII capitals
are lowered, other characters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; a longer text makes a batch of its own.
SLICE_BYTES = 2 << 20

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_CODE = _BYTE_CODE[_LOWER]
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column back to back, and its n+1 offsets. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(text))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def prefix_hashes(data: np.ndarray, code: np.ndarray = _BYTE_CODE) -> np.ndarray:
    """Running polynomial sums; ``range_hash`` turns them into hashes of any range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, stop), equal for equal bytes."""
    unshift = powers(_INVERSE, len(sums))
    return mix((sums[stop] - sums[start]) * unshift[start] + (stop - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (n+1)."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = edges[edges > 0] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text in order, and n+1 offsets
    into them. A text with fewer words has one shingle, its whole word sequence;
    one without words has none."""
    starts, stops, at = words(data, offsets)
    hashes = range_hash(prefix_hashes(data, _WORD_CODE), starts, stops)
    counts = np.diff(at)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    weights = powers(0xD6E8FEB86659FD93, size)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        runs += padded[k:k + len(hashes)] * weights[k]
    left = np.repeat(at[1:], counts) - np.arange(len(hashes))
    keep = left >= size
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = at[text], at[text + 1]
        runs[a] = (hashes[a:b] * weights[:b - a]).sum() + np.uint64(b - a)
        keep[a] = True
    out_counts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(out_counts)])
