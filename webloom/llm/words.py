"""Words of many texts at once, as 64-bit hashes with their places."""

from __future__ import annotations

import numpy as np

from webloom.llm.shingles import BASE, BYTE_CODES, INVERSE, LOWER, mix, powers


def byte_set(*values: int) -> np.ndarray:
    """A mask that tells whether a byte is among ``values``."""
    mask = np.zeros(256, dtype=bool)
    mask[list(values)] = True
    return mask


def find_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last, where words are what ``space`` leaves between."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word, filled = ~space[data], np.diff(offsets) > 0
    opens, closes = word.copy(), word.copy()
    opens[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    # A text's end also ends its last word.
    starts, ends = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[starts], closes[ends] = word[starts], word[ends]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(data: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A hash of every word, with A-Z in lower case; equal wherever the word stands."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[LOWER[data]] * powers(BASE, len(data)), out=total[1:])
    return mix((total[after] - total[first]) * powers(INVERSE, len(data) + 1)[first])


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes, in this order."""
    return mix(left * np.uint64(BASE) + right)
