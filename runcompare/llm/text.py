"""Vectorised word and shingle hashing over the text column of Arrow batches.

A batch is cut into runs of rows of about a megabyte of text, so the arrays stay small whatever the
batch size. A word is hashed from its bytes after A-Z is lower-cased, with a polynomial over random
64-bit byte codes; all words of a run come from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]
_SLOTS = np.random.default_rng(20240502).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def word_bytes(separators: bytes) -> np.ndarray:
    """Boolean table of the byte values that belong to words, given those that separate them."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, ends, data = column.buffers()
    if ends is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    text = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return text[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(batches: Iterator[pa.RecordBatch], column: str = "text",
         size: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text; a longer text is a run alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(first, last - first)
            first = last


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, RUN_BYTES), _powers(_INVERSE, RUN_BYTES)


def _word_run(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words [begin, end) of ``data``, which start and end inside it."""
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)),
                                                           _powers(_INVERSE, len(data)))
    total = _CODES[data]
    total *= up[:len(data)]
    np.cumsum(total, out=total)
    value = total[ends - 1]
    later = begins > 0
    value[later] -= total[begins[later] - 1]
    return value * down[begins]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mix)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and the index of each text's first word (one more at the end)."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    stop = inside.copy()
    stop[:-1] &= ~inside[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(start), np.flatnonzero(stop) + 1
    hashes, first = [], 0
    while first < len(begins):
        low = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, low + RUN_BYTES, side="right")))
        hashes.append(_word_run(data[low:ends[last - 1]], begins[first:last] - low, ends[first:last] - low))
        first = last
    found = mixed(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    return found, np.searchsorted(begins, offsets).astype(np.int64)


def windows(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's runs start.

    A text with fewer words, but at least one, has a single shorter run.
    """
    if len(hashes) == 0:
        return hashes, np.zeros(len(firsts), np.int64)
    counts = np.diff(firsts)
    end = np.repeat(firsts[1:], counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for j in range(min(width, len(hashes))):
        term = hashes[j:] * _SLOTS[j]
        term[at[j:] >= end[:len(hashes) - j]] = 0
        total[:len(hashes) - j] += term
    keep = at + width <= end
    keep[firsts[:-1][counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return mixed(total[keep]), kept[firsts]


def distinct(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text, and where each text's values start."""
    sets = [np.unique(values[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else values[:0]), np.concatenate([[0], np.cumsum(sizes)])
