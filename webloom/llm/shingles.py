"""Word shingles of many texts at once, as sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# A random odd 64-bit number for every byte, and the odd base of the polynomial with its inverse mod 2**64.
BYTE_CODES = np.random.default_rng(23).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)``, mod 2**64."""
    found = np.full(count, base, dtype=np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (A-Z in lower case), and the text it belongs to."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    space, filled = SPACE[data], np.diff(offsets) > 0
    opens, closes = np.roll(space, 1), np.roll(space, -1)
    opens[offsets[:-1][filled]] = True
    closes[offsets[1:][filled] - 1] = True
    first, last = np.flatnonzero(~space & opens), np.flatnonzero(~space & closes)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[LOWER[data]] * powers(BASE, len(data)), out=total[1:])
    hashes = mix((total[last + 1] - total[first]) * powers(INVERSE, len(data))[first])
    return hashes, np.searchsorted(offsets, first, side="right") - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A text with fewer than ``words`` words has its whole sequence as one
    shingle; one without words has none.
    """
    hashes, owner = word_hashes(data, offsets)
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    ends = np.cumsum(counts)
    chained = hashes.copy()
    found = []
    for step in range(1, words):
        chained[:-step] = chained[:-step] * np.uint64(BASE) + hashes[step:]
    chained = mix(chained)
    for count, end in zip(counts, ends, strict=True):
        if count >= words:
            found.append(np.unique(chained[end - count:end - words + 1]))
        else:
            whole = np.uint64(count)
            for word in hashes[end - count:end]:
                whole = mix(np.array([whole ^ word]))[0]
            found.append(np.array([whole] if count else [], np.uint64))
    return found
