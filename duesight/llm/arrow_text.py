"""Word positions and hashes of whole Arrow text columns, vectorised with NumPy.

Text is handled as UTF-8 bytes.  A word class is a table of 256 flags, so a
class that treats every non-ASCII character alike works on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

# Runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Runs of ASCII letters, digits and all non-ASCII characters.
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[65:91] = LETTERS_DIGITS[97:123] = True
LETTERS_DIGITS[128:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20240131))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_PLACE = _RANDOM.integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``PIECE_BYTES``: (first row, rows, bytes, offsets).

    ``offsets`` has one more entry than rows and starts at 0.  A null is an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last - first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class Words:
    """Words of a run of texts: ``start`` and ``end`` byte, ``first`` word of each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_class: np.ndarray):
        inside = word_class[data]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        text_starts = offsets[:-1][offsets[:-1] < len(data)]
        before[text_starts] = False
        is_start = inside & ~before
        after = np.empty_like(inside)
        after[:-1] = inside[1:]
        if len(data):
            after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.data = data
        self.start = np.flatnonzero(is_start)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.count = np.diff(self.first)
        self._word_class = word_class

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word with ASCII capitals in lower case."""
        if not len(self.start):
            return np.empty(0, dtype=np.uint64)
        lengths = np.diff(np.append(self.start, len(self.data)))
        place = np.arange(self.start[0], len(self.data)) - np.repeat(self.start, lengths)
        factor = _PLACE[place & 4095]
        if place.max(initial=0) > 4095:
            factor = factor + (place >> 12).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16)
        values = np.where(self._word_class, _BYTE, np.uint64(0))[self.data[self.start[0]:]] * factor
        sums = np.add.reduceat(values, self.start - self.start[0])
        return mix(sums + (self.end - self.start).astype(np.uint64))

    def text_of(self) -> np.ndarray:
        """The text (row of this run) that each word belongs to."""
        return np.repeat(np.arange(len(self.count)), self.count)


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` values; the last ``size`` - 1 places wrap and are void."""
    total, covered, power, length = None, 0, values, 1
    while True:
        if size & length:
            shifted = np.roll(power, -covered)
            total = shifted if total is None else mix(total * np.uint64(0x9E3779B97F4A7C15) + shifted)
            covered += length
        length *= 2
        if length > size:
            return total
        power = mix(power * np.uint64(0xC2B2AE3D27D4EB4F) + np.roll(power, -length // 2))


def window_extreme(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``size`` values, from its start on."""
    length = 1
    while length * 2 <= size:
        values = choose(values, np.roll(values, -length))
        length *= 2
    return choose(values, np.roll(values, length - size))
