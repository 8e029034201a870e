"""Word and span hashes over whole batches of texts, computed with numpy.

A span's hash is a polynomial over its bytes modulo 2**64, taken from running
sums, so that any span costs the same whatever its length. ASCII letters hash
alike in either case; words end at ASCII white space only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
SEPARATOR = 10
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT[np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values; on short arrays much faster than ``np.unique``."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


class SpanHashes:
    """Hashes of spans of one byte buffer."""

    def __init__(self, data: np.ndarray, fold_case: bool = True):
        power, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold_case else _EXACT)[data] * power[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` bytes, by its start."""
        spans = self._sums[length:] - self._sums[:-length]
        return mix(spans * self._inverse[: len(spans)])


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's UTF-8 bytes, without copying; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[start:end]


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, which bounds what is computed at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def joined(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in runs of about ``size`` bytes: first row, buffer, and each text's start.

    White space separates the texts; a longer text makes a run of its own.
    """
    rows, total, first = [], 0, 0

    def run() -> tuple[int, np.ndarray, np.ndarray]:
        buffer = np.full(total + len(rows) + 1, SEPARATOR, np.uint8)
        starts, at = np.empty(len(rows) + 1, np.int64), 1
        for k, row in enumerate(rows):
            starts[k] = at
            buffer[at : at + len(row)] = row
            at += len(row) + 1
        starts[-1] = at
        return first, buffer, starts

    for row in text_bytes(texts):
        if rows and total + len(row) > size:
            yield run()
            first, rows, total = first + len(rows), [], 0
        rows.append(row)
        total += len(row)
    if rows:
        yield run()


def word_spans(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of a buffer that begins and ends with white space."""
    space = _SPACE[buffer]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    return edges[0::2], edges[1::2]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    weights = mix(np.arange(1, width + 2, dtype=np.uint64))
    weights |= np.uint64(1)
    for _, buffer, begins in joined(texts):
        starts, ends = word_spans(buffer)
        words = SpanHashes(buffer).of(starts, ends)
        full = max(0, len(words) - width + 1)
        shingles = np.zeros(full, np.uint64)
        for k in range(width):
            shingles += words[k : k + full] * weights[k]
        shingles = mix(shingles)
        bounds = np.searchsorted(starts, begins)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield distinct(shingles[a : b - width + 1])
            elif b > a:
                few = np.append(words[a:b], np.uint64(b - a)) * np.append(weights[: b - a], weights[width])
                yield mix(few.sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, np.uint64)
