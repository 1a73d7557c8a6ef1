"""Vectorised word hashing over Arrow string columns.

Words are runs of bytes other than white space, with A-Z in lower case. All
words of a batch are hashed at once with running sums over its bytes, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
# A fixed random value per byte; capitals have their small letter's value.
_VALUE = np.random.RandomState(7).randint(1, 2 ** 63 - 1, 256).astype(np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2^64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, 1 << 20), base)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts and ends; null
    counts as empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 4 << 20, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts fit the given size; a larger
    text stands alone."""
    _, at = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(at, at[start] + most_bytes, "right")) - 1
        stop = min(max(stop, start + 1), start + most_rows, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in text order, and the number of words per row."""
    data, at = text_bytes(column)
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(column), np.int64)
    inside = ~_BLANK[data]
    edge = np.zeros(n + 1, bool)  # a row's start also starts a word
    edge[at] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:n]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUE[data] * _power(_BASE, n)[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power(_INVERSE, n)[starts])
    return hashes, np.diff(np.searchsorted(starts, at))


def per_group(function, **known):
    """``function`` of an Arrow table with its other arguments set, in the form
    that grouped operators of Spark accept."""
    def run(group: pa.Table) -> pa.Table:
        return function(group, **known)

    return run
