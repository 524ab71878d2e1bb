"""Words and hashes of many texts at once, on their UTF-8 bytes.

A batch of texts is one byte array with offsets, as Arrow stores it, so a
few numpy passes find every word and hash every run of words. Words are
runs of bytes other than space and \\t \\n \\v \\f \\r, which never occur
inside a multi-byte character.

Hashes are polynomials over a random value per byte, modulo 2**64, so the
hash of any stretch comes from two prefix sums. Equal strings always have
equal hashes; different ones agree with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BASE = 0x5851F42D4C957F2D
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about `size` bytes: (first row, bytes, offsets).

    Null texts have no bytes. A longer text is a run of its own.
    """
    column = column.cast(pa.large_binary())
    rows = len(column)
    if not rows:
        return
    _, ends, values = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to `size`."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size + 1, base, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


class Hasher:
    """Hashes of any stretches of one byte array."""

    def __init__(self, data: np.ndarray):
        size = max(2 * CHUNK_BYTES, 1 << int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for each pair."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def grams(self, length: int) -> np.ndarray:
        """Hash of every stretch of `length` bytes, by start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words begin and end.

    Text i has the words bounds[i] to bounds[i + 1].
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1][np.diff(offsets)[1:] > 0]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    touching = cuts[inside[cuts] & inside[cuts + 1]]
    starts[touching] = True
    ends[touching] = True
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends), np.searchsorted(first, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: sorted hashes and their bounds.

    ASCII letters compare without case. A text of fewer than `length`
    words has its whole word sequence as its only shingle; one without
    words has none.
    """
    data = LOWER[data]
    starts, ends, bounds = words(data, offsets)
    word = Hasher(data).of(starts, ends)
    counts = np.diff(bounds)
    sizes = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    to = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(to[-1]) + np.repeat(bounds[:-1] - to[:-1], sizes)
    short = np.repeat(np.minimum(counts, length), sizes)
    padded = np.concatenate([word, np.zeros(length, np.uint64)])
    found = short.astype(np.uint64)
    for step in range(length):
        found = found * np.uint64(BASE) + np.where(short > step, padded[at + step], np.uint64(0))
    found = mix(found)
    for a, b in zip(to[:-1].tolist(), to[1:].tolist()):
        found[a:b].sort()
    fresh = np.ones(len(found), bool)
    fresh[1:] = found[1:] != found[:-1]
    fresh[to[:-1][sizes > 0]] = True
    return found[fresh], np.concatenate([[0], np.cumsum(fresh)])[to]
