"""Words, shingles and their 64-bit hashes as numpy arrays over UTF-8 bytes.

A text's words are found with one table lookup per byte.  A word's hash comes
from prefix sums of ``code[byte] * BASE**offset``, so hashing costs a few array
passes and no Python loop over words.  Long texts are hashed in blocks cut
between words, which bounds the temporary arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_BYTES = 1 << 20

# Space and the ASCII controls from tab to carriage return end a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# ASCII letters and digits and every non-ASCII character make up a word.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finalizer)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of BASE and of its inverse modulo 2**64, grown when needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            inverse = pow(BASE, -1, 1 << 64)
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.full(size - 1, base, dtype=np.uint64)]).cumprod(dtype=np.uint64)
                for base in (BASE, inverse))


_POWERS = _Powers()


def text_bytes(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each text of an Arrow string column as bytes, without a copy; None for null."""
    for value in column.cast(pa.large_binary()):
        buffer = value.as_buffer()
        yield None if buffer is None else np.frombuffer(buffer, dtype=np.uint8)


def word_bounds(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte offsets of the words of a text."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors with which ``(sums[end] - sums[start]) * factors[start]`` tells spans of one length apart.

    The arrays take 16 bytes for each byte of ``data``, so long texts go in blocks.
    """
    _POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[data] * _POWERS.up[:len(data)], out=sums[1:])
    return sums, _POWERS.down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans ascend and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        sums, factors = hash_sums(data[base:ends[last - 1]])
        lo, hi = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[hi] - sums[lo]) * factors[lo]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive word hashes (none if there are fewer)."""
    if len(words) < n:
        return words[:0]
    out = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        out *= np.uint64(BASE)
        out += words[i:len(words) - n + 1 + i]
    return mix(out + np.uint64(n))


def shingle_set(data: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, ASCII letters folded.

    A text of fewer than ``n`` words gives its whole word sequence as one
    shingle; a text without words gives an empty set.
    """
    data = FOLD_ASCII[data]
    words = span_hashes(data, *word_bounds(data, SPACED))
    if not len(words):
        return words
    shingles = np.sort(ngram_hashes(words, min(n, len(words))))
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
