"""Suffix arrays over words, and the passages that several pages share.

A suffix starts at any word and runs to the end of its text.  Sorted suffixes
put equal passages side by side, so a repeat of any length is a range of
neighbours, and its length is what they agree in.  Words are compared by their
hashes, which gives the array some fixed order, not the alphabet's.
"""

from __future__ import annotations

from collections import deque

import numpy as np


def suffix_array(words: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes of ``words`` in order, and how many words each shares with the next one.

    Fewer than ``run`` shared words count as none.  Every text in ``words`` must end with a
    value of its own, which no other place holds.
    """
    n = len(words)
    if n < 2:
        return np.arange(n), np.zeros(0, np.int64)
    known, names = np.unique(words, return_inverse=True)
    # As many first words as one number holds are sorted at once; 0 stands behind the end.
    bits = len(known).bit_length()
    width = first_words = max(1, min(run, 63 // bits))
    beginnings = np.zeros(n, np.int64)
    for k in range(width):
        beginnings[: n - k] |= (names[k:] + 1) << (bits * (width - 1 - k))
    order = np.argsort(beginnings)
    in_order = beginnings[order]
    first = np.concatenate(([True], in_order[1:] != in_order[:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    # Ties are sorted by what follows, twice as many words each time.
    ranks = [rank.astype(np.int32)]
    tied = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(tied):
        starts = order[tied]
        both = (rank[starts] << 32) | rank[np.minimum(starts + width, n - 1)]
        by = np.argsort(both)
        starts, both = starts[by], both[by]
        order[tied] = starts
        first = np.concatenate(([True], both[1:] != both[:-1]))
        rank[starts] = tied[np.maximum.accumulate(np.where(first, np.arange(len(tied)), 0))]
        ranks.append(rank.astype(np.int32))
        width *= 2
        tied = tied[~(first & np.append(first[1:], True))]
    shared = np.zeros(n - 1, np.int64)
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    a, b, length = order[near], order[near + 1], np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(a + length, n - 1)] == ranks[level][np.minimum(b + length, n - 1)]
        length += same * (first_words << level)
    going = np.ones(len(near), bool)
    for _ in range(first_words - 1):
        going &= words[np.minimum(a + length, n - 1)] == words[np.minimum(b + length, n - 1)]
        length += going
    shared[near] = np.where(length >= run, length, 0)
    return order, shared


def _longest(shared: list[int], pages: list[int], need: int) -> list[int]:
    """For each of some neighbours the most words that it shares with suffixes of ``need`` pages; a page below 0 does not count."""
    found, held, least, low = [0] * len(pages), {}, deque(), 0
    for high, page in enumerate(pages):
        if high:
            while least and shared[least[-1]] >= shared[high - 1]:
                least.pop()
            least.append(high - 1)
        if page >= 0:
            held[page] = held.get(page, 0) + 1
        while len(held) >= need and low < high and (pages[low] < 0 or held[pages[low]] > 1 or len(held) > need):
            if pages[low] >= 0:
                held[pages[low]] -= 1
                if not held[pages[low]]:
                    del held[pages[low]]
            low += 1
        while least and least[0] < low:
            least.popleft()
        if len(held) >= need and least:
            for i in (low, high):
                found[i] = max(found[i], shared[least[0]])
    for i in range(1, len(found)):
        found[i] = max(found[i], min(found[i - 1], shared[i - 1]))
    for i in range(len(found) - 2, -1, -1):
        found[i] = max(found[i], min(found[i + 1], shared[i]))
    return found


def repeat_lengths(shared: np.ndarray, *wanted: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each suffix of an array the length of the longest passage from there that enough pages hold.

    ``shared`` comes from ``suffix_array``.  Each of ``wanted`` gives every suffix's page, below 0
    where it does not count, and how many different pages (two or more) must hold the passage; all
    of them must be met.
    """
    lengths = np.zeros(len(shared) + 1, np.int64)
    edges = np.flatnonzero(np.concatenate(([True], shared == 0, [True])))
    group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    enough = np.diff(edges) > 1
    for pages, need in wanted:
        counted = np.flatnonzero((pages >= 0) & enough[group])
        most = int(pages.max(initial=0)) + 1
        different = np.bincount(np.unique(group[counted] * most + pages[counted]) // most, minlength=len(enough))
        enough &= different >= need[edges[:-1]]
    for g in np.flatnonzero(enough).tolist():
        low, high = edges[g], edges[g + 1]
        between = shared[low : high - 1].tolist()
        found = [_longest(between, pages[low:high].tolist(), int(need[low])) for pages, need in wanted]
        lengths[low:high] = np.min(found, axis=0)
    return lengths
