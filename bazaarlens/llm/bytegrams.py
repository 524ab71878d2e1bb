"""Hashed byte n-grams of many texts at once, for linear models on text.

Every run of 2, 3 or 4 bytes falls into one of BUCKETS buckets. A linear
model on the mean of bucket values is one table of values per label, so a
text's score is the mean of the table over its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SIZES = (2, 3, 4)
BUCKETS = 1 << 16


def buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, the bucket of the n-gram that starts at each byte.

    Bucket 0 marks places where an n-gram would leave its text.
    """
    wide = np.concatenate([data, np.zeros(max(SIZES), np.uint8)]).astype(np.uint32)
    key = wide[: len(data)].copy()
    for size in range(2, max(SIZES) + 1):
        key |= wide[size - 1 : size - 1 + len(data)] << np.uint32(8 * (size - 1))
        if size in SIZES:
            found = np.maximum((key * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(16), 1)
            for back in range(1, size):
                past = offsets[1:] - back
                found[past[past >= 0]] = 0
            yield found


def counts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one text and the share of its n-grams in each."""
    total = np.zeros(BUCKETS, np.int64)
    for found in buckets(data, np.array([0, len(data)])):
        total += np.bincount(found, minlength=BUCKETS)
    total[0] = 0
    at = np.flatnonzero(total)
    return at, (total[at] / max(1, total.sum())).astype(np.float32)


def means(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Mean of `table` (labels x BUCKETS, 0 in bucket 0) over each text's n-grams."""
    sums = np.zeros((len(offsets) - 1, len(table)))
    lengths = np.diff(offsets)
    full = lengths > 0
    if full.any():
        for found in buckets(data, offsets):
            for label, values in enumerate(table):
                sums[full, label] += np.add.reduceat(values[found], offsets[:-1][full])
    grams = sum(np.maximum(lengths - size + 1, 0) for size in SIZES)
    return sums / np.maximum(grams, 1)[:, None]
