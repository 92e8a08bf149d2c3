"""Word and word-sequence hashes of many texts at once.

The operators that compare texts work on 64-bit word hashes.  They are
computed with numpy over the UTF-8 bytes of a slice of an Arrow column, so no
Python object is made for a word, and memory is bounded by the slice (or by
one text, if that is longer).  All constants are fixed: every task computes
the same hash for the same word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of a uint64 hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random odd uint64 numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_BYTE_CODES = constants(256, seed=7)
_GRAM_CODES = constants(64, seed=11)


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Maps each byte to 0 if it separates words, else to the byte compared."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF  # never occurs in UTF-8, so it can stand for NUL
    if lower:
        table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Words are runs of anything but ASCII white space.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
WHITESPACE_WORDS = byte_table(BLANKS, lower=False)
WHITESPACE_WORDS_LOWER = byte_table(BLANKS, lower=True)
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_WORDS_LOWER = byte_table(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        up = np.full(n, _BASE, dtype=np.uint64)
        down = np.full(n, _BASE_INVERSE, dtype=np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, row offsets)`` slices.

    A slice holds whole texts of up to ``limit`` bytes together, or one text
    that is longer.  NULL reads as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def row_slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into ``(first row, rows)`` slices of up to ``limit`` elements, or of one row with more."""
    ends, row = np.cumsum(sizes), 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + limit, side="right")))
        yield row, end - row
        row = end


@dataclass
class Words:
    """The words of some texts, in order.

    ``hashes``, ``starts`` and ``ends`` (byte positions) have one entry per
    word; the words of text ``i`` are ``first[i]:first[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))


def stretch_hasher(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function hashing the stretches ``starts[i]:ends[i]`` of ``codes``, whatever lies before them."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def power_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``starts[i]:ends[i]`` of ``codes``."""
    return stretch_hasher(codes)(starts, ends)


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray,
                breaks: np.ndarray | None = None) -> Words:
    """Find and hash the words of the texts at ``offsets`` of ``data``.

    ``breaks`` marks bytes that separate words besides those of the table.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    codes = table[data]
    if breaks is not None:
        codes[breaks] = 0
    inside = codes != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = power_hashes(_BYTE_CODES[codes], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def stem_hashes(data: np.ndarray, words: Words, table: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of more than ``length`` bytes, and hashes of their first ``length`` bytes."""
    longer = np.flatnonzero(words.ends - words.starts > length)
    starts = words.starts[longer]
    return longer, mix(power_hashes(_BYTE_CODES[table[data]], starts, starts + length) + np.uint64(length))


def gram_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of ``k`` consecutive word hashes, by the position of the first.

    Sequences that run over the end of a text are included; callers mask them
    with ``Words.room``.  The last ``k - 1`` positions repeat word hashes.
    """
    n = len(hashes) - k + 1
    if n <= 0:
        return hashes.copy()
    total = np.zeros(n, dtype=np.uint64)
    codes = _GRAM_CODES if k <= len(_GRAM_CODES) else constants(k, seed=11)
    for j in range(k):
        total += hashes[j:j + n] * codes[j]
    return np.concatenate([mix(total + np.uint64(k)), hashes[n:]])
