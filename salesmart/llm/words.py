"""Words, hashes and shingles of whole text columns, computed on Arrow buffers with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64 bits wide and the same in every run,
process and machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16  # bytes hashed at a time

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_INSIDE = bytes(b not in _SPACES for b in range(256))
# Codes hashed for each byte: 0 for spaces, and 255, which UTF-8 never uses, for NUL.
_EXACT = bytes(255 if b == 0 else 0 if b in _SPACES else b for b in range(256))
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b for b in _EXACT)
_BASE = 0x9E3779B97F4A7C15  # 5 modulo 8: its powers repeat as late as possible modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                 for b in (_BASE, inverse))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offset at which each row starts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or one row where that is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each row's first word (one more at the end)."""
    inside = np.frombuffer(data.tobytes().translate(_INSIDE), bool)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[:-1][np.diff(offsets) > 0]  # words never run from one row into the next
    first[edges] |= inside[edges]
    edges = edges[edges > 0] - 1
    last[edges] |= inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are sorted, disjoint and not empty."""
    table, out, i = _FOLDED if fold_case else _EXACT, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        part = np.frombuffer(data[low:ends[j - 1]].tobytes().translate(table), np.uint8).astype(np.uint64)
        power, inverse = _powers(max(BLOCK, 1 << int(len(part) - 1).bit_length()) if len(part) > 1 else BLOCK)
        part *= power[:len(part)]
        at, total = starts[i:j] - low, np.concatenate([np.zeros(1, np.uint64), np.cumsum(part)])
        out[i:j] = (total[ends[i:j] - low] - total[at]) * inverse[at]
        i = j
    return mix(out)


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every row, and the index of each row's first word."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    return hash_spans(data, starts, ends, fold_case), rows


def shingle_hashes(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` words, and the index of each row's first one.

    A row with fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(rows)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(offsets[-1]) + np.repeat(rows[:-1] - offsets[:-1], sizes)
    left = np.repeat(rows[1:], sizes) - at  # words from here to the end of the row
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(factors(n)):
        out += np.where(left > k, padded[at + k], np.uint64(1)) * factor
    return mix(out), offsets


@lru_cache
def factors(n: int) -> np.ndarray:
    """An odd multiplier for each position of a run of ``n`` words."""
    return mix(np.arange(101, 101 + n, dtype=np.uint64)) | np.uint64(1)
