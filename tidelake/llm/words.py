"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

The text operators split, hash and compare hundreds of millions of words. Here a block of texts is
one byte array; word borders, word hashes and hashes of word windows come from a few array
operations instead of a Python loop over words. Separators are ASCII bytes, which never occur
inside a longer UTF-8 character, so bytes split exactly as characters would.

A null text reads as an empty one. Hashes have 64 bits and depend on the bytes alone, so they are
equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # texts handled at once; a longer text is a block of its own
FACTOR = 0x9E3779B97F4A7C15
UNFACTOR = pow(FACTOR, -1, 1 << 64)


def byte_mask(*ranges: tuple[int, int]) -> np.ndarray:
    """True for each byte value in one of the closed ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


#: Words between blanks: everything but space, tab and the line ends.
UNSPACED = ~byte_mask((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_mask((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mixed(keys: np.ndarray) -> np.ndarray:
    """The keys with their bits spread, one to one."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(29)
    return keys


BYTE_KEYS = mixed(mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR)))
_FOLDED_KEYS = BYTE_KEYS.copy()
_FOLDED_KEYS[0x41:0x5B] = BYTE_KEYS[0x61:0x7B]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64; kept and grown as longer blocks come."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known)
    return known[:count]


def span_keys(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each values[start:end], from one running sum."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(FACTOR, len(values)), out=total[1:])
    return mixed((total[end] - total[start]) * powers(UNFACTOR, len(total))[start])


@dataclass
class Words:
    """Words of a block: text i has words bounds[i] to bounds[i + 1]; word j is data[start[j]:end[j]]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of `size` words inside one text."""
        last = np.repeat(self.bounds[1:], self.counts) - size
        first = np.flatnonzero(np.arange(len(self.keys)) <= last)
        return first, span_keys(self.keys, first, first + size)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: bool = False) -> Words:
    """The words of the texts data[offsets[i]:offsets[i + 1]]; fold hashes A-Z as a-z."""
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    closes = inside
    closes[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    keys = span_keys((_FOLDED_KEYS if fold else BYTE_KEYS)[data], start, end)
    return Words(data, start, end, np.searchsorted(start, offsets), keys)


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, offsets) of about `size` bytes, whole texts each."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
