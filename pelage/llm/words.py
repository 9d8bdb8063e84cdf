"""Words of whole text batches as numpy arrays.

The texts of an Arrow batch are joined into one byte array, word boundaries
come from a 256-entry table of word bytes, and words and word windows get
64-bit polynomial hashes from prefix sums, so no Python object is made per
word. Every byte of a non-ASCII character counts as part of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

#: Bytes of words separated by ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters and digits and non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Chunk:
    """Some consecutive texts of a batch: ``first`` is the row of the first."""

    first: int
    data: np.ndarray        # the bytes of all texts, each followed by a line feed
    text_start: np.ndarray  # where each text begins, and the end of the last
    starts: np.ndarray      # where each word begins
    ends: np.ndarray
    word_start: np.ndarray  # the number of words before each text, and of all

    def __len__(self) -> int:
        return len(self.text_start) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_start))


def chunks(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False,
           size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a batch into chunks of about ``size`` bytes; null texts are empty.

    A text is never cut: one longer than ``size`` makes a chunk of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    upto = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False) + 1)
    row = 0
    while row < len(texts):
        before = upto[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(upto, before + size, "right")))
        part = pc.binary_join_element_wise(texts.slice(row, stop - row),
                                           pa.scalar("", pa.large_string()),
                                           pa.scalar("\n", pa.large_string()))
        _, offsets, values = part.buffers()
        at = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(values, np.uint8)[at[0]:at[-1]]
        if lower:
            data = LOWER[data]
        inside = word_bytes[data]
        flips = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            flips = np.concatenate([[0], flips])
        starts, ends = flips[::2], flips[1::2]
        begin = at - at[0]
        yield Chunk(row, data, begin, starts, ends, np.searchsorted(starts, begin))
        row = stop


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base modulo 2^64 and their inverses."""
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * CHUNK_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, inverse = _power_tables(len(values))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=prefix[1:])
    return _mixed((prefix[ends] - prefix[starts]) * inverse[starts])


def word_hashes(chunk: Chunk) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every chunk."""
    return _range_hashes(_CODES[chunk.data], chunk.starts, chunk.ends)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes of all windows of ``width`` consecutive word hashes."""
    n = max(0, len(words) - width + 1)
    starts = np.arange(n)
    return _range_hashes(words, starts, starts + width)


def intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the maximal true runs of ``mask``."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]
