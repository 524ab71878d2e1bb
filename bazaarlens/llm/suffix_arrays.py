"""Suffix arrays by induced sorting, and their permuted common prefixes.

A suffix is smaller or larger than its right neighbour. The leftmost smaller
suffixes divide the text into short substrings. Sorting those, by recursion on
the string of their names, is enough to induce the order of all suffixes in
two linear sweeps.
"""

from __future__ import annotations

import numpy as np


def _induce(text: list[int], sizes: list[int], smaller: bytearray, leftmost: list[int]) -> list[int]:
    """All suffixes in order, from the leftmost smaller ones in theirs."""
    order = [-1] * len(text)
    ends, total = [], 0
    for size in sizes:
        total += size
        ends.append(total)
    tails = ends[:]
    for at in reversed(leftmost):
        tails[text[at]] -= 1
        order[tails[text[at]]] = at
    heads = [end - size for end, size in zip(ends, sizes)]
    for at in order:
        if at > 0 and not smaller[at - 1]:
            letter = text[at - 1]
            order[heads[letter]] = at - 1
            heads[letter] += 1
    tails = ends
    for i in range(len(text) - 1, -1, -1):
        at = order[i]
        if at > 0 and smaller[at - 1]:
            letter = text[at - 1]
            tails[letter] -= 1
            order[tails[letter]] = at - 1
    return order


def _sorted(text: list[int], letters: int) -> list[int]:
    """Suffix order of a string whose last letter, 0, occurs only there."""
    length = len(text)
    smaller = bytearray(length)
    smaller[-1] = 1
    for i in range(length - 2, -1, -1):
        smaller[i] = text[i] < text[i + 1] or (text[i] == text[i + 1] and smaller[i + 1])
    leftmost = [i for i in range(1, length) if smaller[i] and not smaller[i - 1]]
    sizes = np.bincount(text, minlength=letters).tolist()
    rough = _induce(text, sizes, smaller, leftmost)

    ends = dict(zip(leftmost, [*leftmost[1:], length - 1]))
    names, name, last = {}, -1, None
    for at in rough:
        if at in ends:
            part = text[at : ends[at] + 1]
            if part != last:
                name, last = name + 1, part
            names[at] = name
    if name + 1 < len(leftmost):
        shorter = _sorted([names[at] for at in leftmost], name + 1)
        leftmost = [leftmost[i] for i in shorter]
    else:
        leftmost = sorted(leftmost, key=names.__getitem__)
    return _induce(text, sizes, smaller, leftmost)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of small numbers, in lexicographic order."""
    if not len(data):
        return np.zeros(0, np.int64)
    return np.array(_sorted([*(data.astype(np.int64) + 1).tolist(), 0], int(data.max()) + 2)[1:], np.int64)


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each start: the suffix just before it in order, and how many bytes they share.

    The first suffix has none (-1) and shares 0. Where the bytes in front of
    two neighbours are equal, their common prefix is one shorter than that of
    the start before, so only the others are compared.
    """
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(len(data))
    own = (before <= 0) | (at == 0)
    own |= data[at - 1] != data[np.maximum(before, 1) - 1]
    shared = np.zeros(len(data), np.int64)
    active = np.flatnonzero(own & (before >= 0))
    while len(active):
        a, b = active + shared[active], before[active] + shared[active]
        inside = (a < len(data)) & (b < len(data))
        active, a, b = active[inside], a[inside], b[inside]
        active = active[data[a] == data[b]]
        shared[active] += 1
    source = np.maximum.accumulate(np.where(own, at, 0))
    return before, shared[source] - (at - source)
