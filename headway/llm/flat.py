"""Whole batches of texts as flat byte arrays, with word positions and hashes.

An Arrow text column already holds all its texts as one run of UTF-8 bytes. These
helpers work on that run at once, so per-text Python work is not needed for
splitting and hashing. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1, _M2, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over the whole number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


# A fixed random number for each byte value, and for each place in a word.
BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * _STEP)
_PLACE = np.full(1 << 12, 0xD6E8FEB86659FD93, np.uint64)
_PLACE[0] = 1
_PLACE = np.cumprod(_PLACE, dtype=np.uint64)


class Texts(NamedTuple):
    """Bytes of all texts, and where each text starts and ends in them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def flat(column: pa.Array) -> Texts:
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return Texts(data[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0], bounds[1:] - bounds[0])


def pieces(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that memory stays bounded.

    A longer text is a batch of its own.
    """
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(length) // size
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


class Words(NamedTuple):
    """Starts, ends and hashes of all words, and the first and last word number of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def words(texts: Texts) -> Words:
    """Longest runs without blanks, A-Z lower-cased; words never cross texts."""
    data, starts, ends = texts
    filled = ends > starts
    blank = BLANK[data]
    after_blank = np.ones(len(data), bool)
    after_blank[1:] = blank[:-1]
    after_blank[starts[filled]] = True
    before_blank = np.ones(len(data), bool)
    before_blank[:-1] = blank[1:]
    before_blank[ends[filled] - 1] = True
    a = np.flatnonzero(~blank & after_blank)
    b = np.flatnonzero(~blank & before_blank) + 1
    return Words(a, b, span_hashes(LOWER[data], a, b, blank), np.searchsorted(a, starts), np.searchsorted(a, ends))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    """64-bit hashes of ascending, disjoint spans; bytes between them are `skipped`."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    length = ends - starts
    place = np.arange(len(data))
    place[starts[0] :] -= np.repeat(starts, np.diff(starts, append=len(data)))
    places = _PLACE
    if length.max() > len(places):
        places = np.full(length.max(), 0xD6E8FEB86659FD93, np.uint64)
        places[0] = 1
        places = np.cumprod(places, dtype=np.uint64)
    code = BYTE_CODE[data] * places[np.minimum(place, len(places) - 1)]
    code[skipped] = 0
    return mixed(np.add.reduceat(code, starts) + length.astype(np.uint64) * _STEP)


def chained(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every `n` neighbours in order; the i-th covers hashes i to i + n - 1."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        total = mixed(total * _STEP + hashes[k : len(hashes) - n + 1 + k])
    return total


def shingle_sets(found: Words, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its n-word shingles.

    A text of fewer words has its whole sequence as its only shingle.
    """
    full = chained(found.hashes, n)
    for a, b in zip(found.first.tolist(), found.last.tolist()):
        yield np.unique(full[a : b - n + 1]) if b - a >= n else chained(found.hashes[a:b], b - a) if b > a else full[:0]
