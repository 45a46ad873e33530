"""A run-length index of many short texts, and their long repeats.

The Burrows-Wheeler transform of repetitive texts has few runs. Wherever a run
begins, the index keeps the text position there, its neighbour in sorted order
and the length they share. These samples give every position's neighbour and
shared length, so the sorted order itself need not be kept.
"""

from __future__ import annotations

import numpy as np


def _sorted_suffixes(codes: np.ndarray, left: np.ndarray, owner: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions in sorted order; no text may be longer than ``depth``.

    ``codes`` are 0 where a text ends, ``left`` counts the codes up to there
    and ``owner`` numbers the texts. Of equal endings the earlier text's is first.
    """
    size, bits, owner_bits = len(codes), int(codes.max()).bit_length(), int(owner[-1]).bit_length()
    width = max(1, (63 - owner_bits) // max(bits, 1))
    keys = np.zeros(size, np.int64)
    for step in range(min(width, size)):
        keys <<= bits
        keys[:size - step] |= np.where(left[:size - step] >= step, codes[step:], 0)
    keys = keys << owner_bits | np.where(left < width, owner, 0)
    order = np.argsort(keys)
    fresh = np.diff(keys[order], prepend=-1) != 0
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    while width < depth:
        # Only suffixes that agree so far are sorted on; they all go on for another ``width`` codes.
        tied = np.flatnonzero(~fresh | ~np.append(fresh[1:], True))
        if not len(tied):
            break
        at = order[tied]
        keys = rank[at] * size + rank[at + width]
        by_key = np.argsort(keys)
        at, fresh[tied] = at[by_key], np.diff(keys[by_key], prepend=-1) != 0
        order[tied] = at
        rank[at] = np.maximum.accumulate(np.where(fresh[tied], tied, 0))
        width *= 2
    return order


def _shared_lengths(data: np.ndarray, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many bytes agree from positions ``one`` and ``other`` on, up to ``most``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    found, active = np.zeros(len(one), np.int64), np.arange(len(one))
    while len(active):
        at = found[active]
        differ = words[np.minimum(one[active] + at, len(data))] != words[np.minimum(other[active] + at, len(data))]
        equal = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
        found[active] += equal
        active = active[(equal == 8) & (found[active] < most[active])]
    return np.minimum(found, most)


class RunIndex:
    """Run-length index of ``texts``, which lie one after the other in ``data``."""

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        # Every text ends with a symbol of its own, so no repeat runs from one text into the next.
        count, ends = len(lengths), np.cumsum(lengths + 1) - 1
        self.left = np.repeat(ends, lengths + 1) - np.arange(len(data) + count)
        symbols = np.empty(len(data) + count, np.int64)
        inside = self.left > 0
        symbols[inside], symbols[ends] = data + np.int64(count), np.arange(count)
        text = np.zeros(len(symbols), np.uint8)
        text[inside] = data
        codes = np.zeros(len(symbols), np.int64)
        codes[inside] = np.cumsum(np.bincount(data, minlength=256) > 0)[data]
        order = _sorted_suffixes(codes, self.left, np.repeat(np.arange(count), lengths + 1), int(lengths.max(initial=0)) + 1)
        transform = symbols[order - 1]
        heads = np.flatnonzero(np.diff(transform, prepend=-1))
        heads = heads[heads > 0]
        at, above = order[heads], order[heads - 1]
        shared = _shared_lengths(text, at, above, np.minimum(self.left[at], self.left[above]))
        by_place = np.argsort(at)
        self.at, self.above, self.shared = at[by_place], above[by_place], shared[by_place]
        self.first = order[0]

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For every position in turn, its upper neighbour in sorted order and the length they share."""
        places = np.arange(len(self.left))
        # From a sampled position on, a position and its neighbour move together up to the next sample.
        sample = np.searchsorted(self.at, places, side="right") - 1
        moved = places - self.at[sample]
        neighbour, length = self.above[sample] + moved, self.shared[sample] - moved
        alone = (sample < 0) | (places == self.first)
        return np.where(alone, places, neighbour), np.where(alone, 0, length)

    def repeats(self, length: int) -> np.ndarray:
        """Whether the ``length`` bytes from each position on also start at an earlier position."""
        if not len(self.at):
            return np.zeros(len(self.left), bool)
        neighbour, shared = self.matching_statistics()
        top = np.where(shared >= length, neighbour, np.arange(len(self.left)))
        while True:
            higher = top[top]
            if (higher == top).all():
                break
            top = higher
        _, first = np.unique(top, return_index=True)
        earliest = np.zeros(len(top), bool)
        earliest[first] = True
        return ~earliest
