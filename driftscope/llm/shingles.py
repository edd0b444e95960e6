"""Hashes of word sequences, computed for many texts at once.

Words are the longest runs without ASCII white space.  A text's bytes are
summed with position weights; the difference of two running sums is then the
hash of any word, so no word is ever cut out as an object of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text handled together; longer texts are handled alone.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    back = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                 for b in (_BASE, back))


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(first, end) of runs of texts with about BLOCK_BYTES together."""
    sizes = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BLOCK_BYTES, "right")) - 1)
        yield first, end
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each begins, with the end last."""
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not texts.buffers()[2] or starts[0] == starts[-1]:
        return np.empty(0, np.uint8), starts - starts[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every word, in order."""
    data, starts = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = starts[:-1][starts[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = scramble((sums[ends] - sums[begins]) * down[begins])
    return np.searchsorted(starts, begins, "right") - 1, hashes


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash of 44 bits, count) of each text's word sequences.

    A text with fewer words than ``words`` has one sequence, of all of them;
    a text without words has none.  At most 2^20 texts at a time.
    """
    owner, hashes = word_hashes(texts)
    n = len(owner)
    if not n:
        return owner, hashes, owner
    total, full = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(min(words, n)):
        same = owner[k:] == owner[:n - k]
        weight = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        total[:n - k] += np.where(same, hashes[k:] * weight, np.uint64(0))
        if k == words - 1:
            full[:n - k] = same
    first = np.ones(n, bool)
    first[1:] = owner[1:] != owner[:-1]
    total, owner = scramble(total)[full | first], owner[full | first]
    keys, counts = np.unique((owner.astype(np.uint64) << np.uint64(44)) | (total >> np.uint64(20)), return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts
