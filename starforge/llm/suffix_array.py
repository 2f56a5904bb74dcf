"""Suffix order of a byte string by induced sorting, and the prefixes that neighbours share.

Suffixes are classified as smaller (S) or larger (L) than their successor. Once the leftmost S
suffixes of all runs are in order, one pass over the buckets of first bytes induces the order
of the L suffixes and one pass back that of the S suffixes. Each pass handles the suffixes of a
bucket together in numpy. The leftmost S suffixes are ordered by their names, the ranks of the
substrings between them; where names repeat, pairs of names are named again.
"""

from __future__ import annotations

import numpy as np

from starforge.llm.text_arrays import mix, powers

_BASE = 0xA0761D6478BD642F
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))  # a random number for each byte


class PrefixHashes:
    """Hashes of any substring of a byte string."""

    def __init__(self, data: np.ndarray):
        values = _BYTES[data] * powers(_BASE, len(data))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        self.shift = powers(_BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]

    def of_all(self, length: int) -> np.ndarray:
        """The hashes of all substrings of ``length`` bytes, by their starts."""
        n = max(len(self.sums) - length, 0)
        return (self.sums[length:] - self.sums[:n]) * self.shift[:n]


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """True for S suffixes; the end of the string counts as the smallest symbol."""
    changes = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    rises = np.append(data[changes[:-1] + 1] > data[changes[:-1]], False)
    return np.repeat(rises, np.diff(changes, prepend=-1))


def _place(order: np.ndarray, free: np.ndarray, data: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Puts suffixes, in turn, on the next free places of their buckets."""
    symbols = data[suffixes]
    by_symbol = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=256)
    nth = np.arange(len(suffixes)) - (np.cumsum(counts) - counts)[symbols[by_symbol]]
    order[free[symbols[by_symbol]] + step * nth] = suffixes[by_symbol]
    free += step * counts


def _induce(data: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The suffix order that ordered leftmost S suffixes imply."""
    counts = np.bincount(data, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    order = np.full(len(data), -1, np.int64)
    free = starts.copy()
    symbols = data[leftmost]
    seeds = leftmost[np.argsort(symbols, kind="stable")]
    seed_ends = np.cumsum(np.bincount(symbols, minlength=256))
    if not small[-1]:
        _place(order, free, data, np.array([len(data) - 1]), 1)  # the end precedes every symbol
    for symbol in np.flatnonzero(counts):
        done = starts[symbol]
        while done < free[symbol]:
            end = free[symbol]
            before = order[done:end] - 1
            done = end
            before = before[before >= 0]
            _place(order, free, data, before[~small[before]], 1)
        before = seeds[seed_ends[symbol] - np.count_nonzero(symbols == symbol):seed_ends[symbol]] - 1 \
            if len(seeds) else seeds
        _place(order, free, data, before[before >= 0], 1)
    first_small = free
    free = ends - 1
    for symbol in np.flatnonzero(counts)[::-1]:
        done = ends[symbol] - 1
        while done > free[symbol]:
            end = free[symbol]
            before = order[end + 1:done + 1][::-1] - 1
            done = end
            before = before[before >= 0]
            _place(order, free, data, before[small[before]], -1)
        before = order[starts[symbol]:first_small[symbol]][::-1] - 1
        before = before[before >= 0]
        _place(order, free, data, before[small[before]], -1)
    return order


def _named(keys: list[np.ndarray]) -> np.ndarray:
    """Ranks of rows by their keys, the most important first; equal rows share a rank."""
    by_keys = np.lexsort(keys[::-1])
    new = np.zeros(len(by_keys), bool)
    for key in keys:
        new[1:] |= key[by_keys[1:]] != key[by_keys[:-1]]
    ranks = np.empty(len(by_keys), np.int64)
    ranks[by_keys] = np.cumsum(new)
    return ranks


def suffix_order(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in order.

    With ``depth``, only the first ``depth`` bytes of each suffix are sure to count.
    """
    if len(data) < 2:
        return np.arange(len(data))
    small = _smaller_than_successor(data)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        # A first pass from unordered seeds brings the substrings between them into order.
        order = _induce(data, small, leftmost)
        is_seed = np.zeros(len(data), bool)
        is_seed[leftmost] = True
        by_part = order[is_seed[order]]
        number = np.cumsum(is_seed) - 1
        part_end = np.append(leftmost[1:] + 1, len(data))
        parts = PrefixHashes(data).of(leftmost, part_end)
        parts[-1] ^= np.uint64(1)  # the last part runs into the end and equals no other
        ordered = number[by_part]
        ranks = np.empty(len(leftmost), np.int64)
        ranks[ordered] = np.cumsum(np.append(False, parts[ordered[1:]] != parts[ordered[:-1]]))
        width = 1
        while ranks.max() < len(ranks) - 1 and (depth is None or 2 * width < depth):
            following = np.append(ranks[width:], np.full(min(width, len(ranks)), -1))[:len(ranks)]
            ranks = _named([ranks, following])
            width *= 2
        leftmost = leftmost[np.argsort(ranks, kind="stable")]
    return _induce(data, small, leftmost)


def shares_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``order`` but the first, whether the suffix there has its first ``length``
    bytes in common with the one before."""
    hashes = PrefixHashes(data)
    whole = order + length <= len(data)
    prefixes = hashes.of(order, np.minimum(order + length, len(data)))
    return (prefixes[1:] == prefixes[:-1]) & whole[1:] & whole[:-1]
