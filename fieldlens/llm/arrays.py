"""Words, lines and shingles of Arrow text columns as numpy arrays.

The text operators need a few integers per word of every document.  A Python
loop over words would dominate their cost, so this module works on the UTF-8
bytes of many documents at once: one running sum of a polynomial hash gives the
hash of any span (a word, a line) as a difference of two of its entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text that is worked on at once.  Every byte takes up to a hundred bytes of arrays, and a
#: Python worker keeps the memory it has once used.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Alphabet:
    """Which bytes make up words, and which bytes count as equal in a hash."""

    solid: np.ndarray
    values: np.ndarray


#: Words are runs of anything but ASCII white space; case and marks count.
EXACT = Alphabet(~WHITE, _BYTE_VALUES)


def _folded() -> Alphabet:
    byte = np.arange(256)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    digit = (byte >= 48) & (byte <= 57)
    return Alphabet(upper | lower | digit | (byte >= 128),
                    _BYTE_VALUES[np.where(upper, byte + 32, byte)])


#: Words are runs of ASCII letters, digits and all non-ASCII characters; ASCII case is ignored.
FOLDED = _folded()


@dataclass
class Texts:
    """The bytes of consecutive rows; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Runs of whole rows of about ``slice_bytes``, each with its first row's index.

    Nulls read as empty texts.  A row longer than ``slice_bytes`` is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, Texts(data[offsets[first]:offsets[last]],
                           offsets[first:last + 1] - offsets[first])
        first = last


class Spans:
    """Hashes of any byte spans of ``texts``."""

    def __init__(self, texts: Texts, alphabet: Alphabet = EXACT):
        values = alphabet.values[texts.data]
        values *= _power_table(_BASE, len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _power_table(_INVERSE, len(self._sums))
        return (self._sums[ends] - self._sums[starts]) * back[starts]


@dataclass
class Words:
    """One entry per word: its hash, its row within the slice and its byte span."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def words(texts: Texts, alphabet: Alphabet = EXACT, spans: Spans | None = None) -> Words:
    solid = alphabet.solid[texts.data]
    edge = np.zeros(len(solid) + 1, bool)
    edge[texts.offsets] = True
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1] | edge[1:-1]
    end[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    spans = spans or Spans(texts, alphabet)
    return Words(spans.hashes(starts, ends), rows, starts, ends)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every window of ``size`` words within one row."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.flatnonzero(found.rows[:n] == found.rows[size - 1:])
    total = found.hashes[whole]
    for j in range(1, size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + found.hashes[whole + j]
    return mix(total), whole


def per_row(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(rows, weights, minlength=n)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of ``keys``: found twice or more, and equal to another entry already counted once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order] = same[1:] | same[:-1]
    again[order] = same[:-1]
    return twice, again
