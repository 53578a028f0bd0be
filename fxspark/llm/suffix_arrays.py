"""Suffix arrays by induced sorting, and their common prefixes, on arrays.

The suffixes of a text are L (larger than the next suffix) or S (smaller). The
leftmost S suffixes of each run cut the text into substrings; sorting these
induces the order of all suffixes in two linear passes over the buckets of
equal first characters. Within a pass, all suffixes that one bucket induces are
placed at once.
"""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The last character must be smaller than all others."""
    n = len(text)
    small = np.zeros(n, bool)
    small[-1] = True
    # A run of equal characters has the type of its last one.
    differs = np.flatnonzero(text[:-1] != text[1:])
    ends = differs[np.searchsorted(differs, np.arange(n - 1))]
    small[:-1] = text[ends] < text[ends + 1]
    return small


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S ones in order."""
    n, size = len(text), int(text.max()) + 1
    ends = np.cumsum(np.bincount(text, minlength=size))
    starts = ends - np.bincount(text, minlength=size)
    out = np.full(n, -1, np.int32)
    first = text[seeds]
    order = np.argsort(first, kind="stable")
    seeds_of = np.concatenate([[0], np.cumsum(np.bincount(first, minlength=size))])
    seeds = seeds[order]

    def place(found: np.ndarray, kind: bool, at: np.ndarray, step: int) -> None:
        """Put the suffixes one character to the left into their buckets, in this order."""
        left = found[found > 0] - 1
        left = left[small[left] == kind]
        if not len(left):
            return
        bucket = text[left]
        order = np.argsort(bucket, kind="stable")
        left, bucket = left[order], bucket[order]
        new = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        count = np.diff(np.append(new, len(bucket)))
        rank = np.arange(len(bucket)) - np.repeat(new, count)
        out[at[bucket] + step * rank] = left
        at[bucket[new]] += step * count

    heads = starts.copy()
    for c in range(size):
        done = starts[c]
        while done < heads[c]:
            upto = heads[c]
            place(out[done:upto], False, heads, 1)
            done = upto
        place(seeds[seeds_of[c] : seeds_of[c + 1]], False, heads, 1)
    tails = ends - 1
    for c in range(size - 1, -1, -1):
        done = ends[c] - 1
        while done > tails[c]:
            upto = tails[c]
            place(out[upto + 1 : done + 1][::-1], True, tails, -1)
            done = upto
        place(out[starts[c] : heads[c]][::-1], True, tails, -1)
    out[0] = n - 1
    return out


def _order_names(names: np.ndarray) -> np.ndarray:
    """The order of a string's suffixes, whose characters are numbers without limit.

    Buckets would hold one suffix each here, so the recursion sorts pairs: first
    of neighbouring characters, then of the pairs' ranks, doubling each time.
    """
    ranks, width, n = names.astype(np.int64), 1, len(names)
    while True:
        pairs = ranks * (n + 1)
        pairs[: n - width] += ranks[width:] + 1
        distinct, ranks = np.unique(pairs, return_inverse=True)
        if len(distinct) == n:
            return np.argsort(ranks)
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in order.

    ``text`` holds small numbers above 0 and ends with a single 0.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32)
    small = suffix_types(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(seeds) < 2:
        return _induce(text, small, seeds)
    # The first pass sorts the substrings between seeds; equal ones share a name.
    rough = _induce(text, small, seeds)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    by_order = rough[is_seed[rough]].astype(np.int64)
    length = np.zeros(len(text), np.int64)
    length[seeds] = np.diff(np.append(seeds, len(text) - 1)) + 1
    a, b = by_order[:-1], by_order[1:]
    equal = length[a] == length[b]
    for at in range(int(length[seeds].max())):
        open_ = np.flatnonzero(equal & (length[a] > at))
        if not len(open_):
            break
        equal[open_] = text[a[open_] + at] == text[b[open_] + at]
    names = np.zeros(len(text), np.int64)
    names[by_order] = np.concatenate([[0], np.cumsum(~equal)])
    return _induce(text, small, seeds[_order_names(names[seeds])])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each position, the prefix its suffix shares with the one before it in order.

    Where the characters to the left agree too, the prefix is that of the
    position to the left less one; only the others are compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    follows = np.zeros(n, bool)
    at = np.flatnonzero(before > 0)
    at = at[at > 0]
    follows[at] = (text[at - 1] == text[before[at] - 1]) & (before[at - 1] == before[at] - 1)
    heads = np.flatnonzero(~follows)
    shared = np.zeros(len(heads), np.int64)
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(4, text.dtype)), 4)
    open_ = np.flatnonzero(before[heads] >= 0)
    while len(open_):
        x, y = heads[open_] + shared[open_], before[heads[open_]] + shared[open_]
        same = np.cumprod(words[np.minimum(x, n - 1)] == words[np.minimum(y, n - 1)], axis=1).sum(1)
        shared[open_] += same
        open_ = open_[same == 4]
    out = np.zeros(n, np.int64)
    out[heads] = shared
    last = heads[np.searchsorted(heads, np.arange(n), "right") - 1]
    return np.maximum(0, out[last] - (np.arange(n) - last))
