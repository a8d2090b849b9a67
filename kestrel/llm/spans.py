"""Word spans and 64-bit word keys of Arrow string columns, computed with NumPy.

Operators that need every word of every text run inside ``mapInArrow``.  They view a
column as one byte buffer, mark the bytes that belong to words and get all word borders
and keys from a few array operations, so the cost per word is tens of nanoseconds and no
Python object exists per word.  Texts are handled in slices of a few megabytes, which
bounds a task's memory whatever the batch size; one very long text is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_RUN = 1 << 16


def _powers(base: int) -> np.ndarray:
    """The first ``_RUN`` powers of a number modulo 2**64."""
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.append(np.uint64(1), np.full(_RUN - 1, base, np.uint64)))


_UP, _DOWN = _powers(int(_BASE)), _powers(pow(int(_BASE), -1, 1 << 64))
_UP_RUN, _DOWN_RUN = (pow(int(table[1]), _RUN, 1 << 64) for table in (_UP, _DOWN))


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


BLANKS = byte_set(b" \t\n\x0b\x0c\r")
NOT_BLANK = ~BLANKS
LETTERS = byte_set(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its ``len + 1`` offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column into runs of whole texts of about ``size`` bytes: (first row, bytes, offsets)."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every maximal run of member bytes, and the number of runs per text."""
    inside = member[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(first, offsets))


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection, so distinct keys stay distinct)."""
    with np.errstate(over="ignore"):
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(32))


class SpanHasher:
    """64-bit keys of arbitrary byte ranges of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        up = 1
        for start in range(0, len(data), _RUN):
            part = data[start : start + _RUN]
            with np.errstate(over="ignore"):
                sums = np.cumsum((part + np.uint64(1)) * _UP[: len(part)]) * np.uint64(up)
                self._sums[start + 1 : start + 1 + len(part)] = sums + self._sums[start]
            up = up * _UP_RUN % (1 << 64)
        runs = len(data) // _RUN + 1
        self._far = np.array([pow(_DOWN_RUN, k, 1 << 64) for k in range(runs)], np.uint64)

    def keys(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self._sums[ends] - self._sums[starts]) * _DOWN[starts % _RUN] * self._far[starts // _RUN])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of many ranges, one range after the other."""
    total = int(lengths.sum())
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.arange(total) + np.repeat(shift, lengths)


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word once, with a blank before and after it, one after the other.

    Returns the bytes, where each framed word begins, its framed length, and for every
    given word the number of its distinct form.
    """
    _, first, word_of = np.unique(SpanHasher(data).keys(starts, ends), return_index=True, return_inverse=True)
    starts, lengths = starts[first], (ends - starts)[first]
    framed = lengths + 2
    begin = np.cumsum(framed) - framed
    text = np.full(int(framed.sum()), 32, np.uint8)
    text[ragged(begin + 1, lengths)] = data[ragged(starts, lengths)]
    return text, begin, framed, word_of
