"""Words and word shingles of a text as 64-bit hashes, computed on its bytes with numpy."""

from __future__ import annotations

import numpy as np

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True

# Random 64-bit codes per byte value (A-Z share those of a-z) and per position in a word.
_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(0, 2**63, 65536, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser over a uint64 array."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word of the UTF-8 text, in order.

    Words are the runs of characters other than ASCII white space; A-Z count
    as a-z.
    """
    data = np.frombuffer(text or b"", np.uint8)
    gap = _GAP[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    starts = np.cumsum(lengths) - lengths
    places = np.arange(starts[-1] + lengths[-1]) - np.repeat(starts, lengths)
    codes = _BYTE[data[~gap]] * _PLACE[places & 0xFFFF]
    return mixed(np.add.reduceat(codes, starts) + lengths.astype(np.uint64))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` words, in order; none if there are fewer."""
    count = len(words) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    rolled = words[:count].copy()
    for shift in range(1, width):
        rolled *= _STEP
        rolled += words[shift : shift + count]
    return mixed(rolled + np.uint64(width))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of the whole text.

    A text with fewer words is one shingle; null, empty and blank texts have none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    found = windows(words, min(width, len(words)))
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
