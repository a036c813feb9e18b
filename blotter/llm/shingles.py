"""Word and shingle hashes of texts, computed on whole Arrow batches.

Words are runs of characters other than space and the controls 0x09-0x0D;
the letters A-Z count as a-z.  Neither class of byte occurs inside a
multi-byte UTF-8 character, so words are found and hashed on the bytes
themselves, for all texts of a batch at once.

A word's hash is a polynomial over its bytes, modulo 2**64, with a random
value for each byte and an odd random base; a shingle's hash is the same over
its words' mixed hashes.  Equal sequences have equal hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; the arrays of one step take about 40 bytes for each.
PIECE = 1 << 20
SHINGLE_WORDS = 5

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BASE = int(_RANDOM.integers(1 << 62)) * 2 + 1
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, PIECE + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """The words of neighbouring texts: where each starts and ends in `data`,
    and its hash.  Text i of the run has the words bounds[i] to bounds[i + 1];
    `first` is the run's first text in its batch."""

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _piece_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of at most PIECE bytes."""
    gap = np.ones(len(data) + 2, bool)
    np.take(_SPACE, data, out=gap[1:-1])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP[: len(data)], out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _DOWN[starts])


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends (byte positions) and hashes of the words of a text of any
    length, hashed piece by piece, each cut at a space.  A word longer than a
    piece is hashed in parts."""
    if len(data) <= PIECE:
        return _piece_words(data)
    found, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        starts, ends, hashes = _piece_words(data[at:end])
        found.append((starts + at, ends + at, hashes))
        at = end
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    first = np.flatnonzero(np.append(True, starts[1:] != ends[:-1])[: len(starts)])
    last = np.append(first[1:], len(starts)) - 1
    for i, j in zip(first[first != last], last[first != last], strict=True):
        for k in range(i + 1, j + 1):
            hashes[i : i + 1] = mix(hashes[i : i + 1] * np.uint64(_BASE) + hashes[k])
    return starts[first], ends[last], hashes[first]


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a batch's texts and the position where each one starts (one
    more than there are texts); a null text has no bytes."""
    large = column.cast(pa.large_string()).fill_null("")
    if not len(large):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(large.buffers()[1], np.int64)[large.offset : large.offset + len(large) + 1]
    data = large.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def batch_words(column: pa.Array) -> Iterator[Words]:
    """The words of a batch's texts, in runs of texts of up to PIECE bytes
    together; a longer text is a run of its own."""
    data, offsets = texts(column)
    first, n = 0, len(offsets) - 1
    # A space after each text keeps the words of neighbours apart.
    spaced = offsets + np.arange(n + 1)
    while first < n:
        last = max(first + 1, int(np.searchsorted(spaced, spaced[first] + PIECE, "right")) - 1)
        if last == first + 1:
            own = data[offsets[first] : offsets[last]]
            starts, ends, hashes = words(own)
            yield Words(first, np.array([0, len(hashes)]), hashes, starts, ends, own)
        else:
            begin = spaced[first : last + 1] - spaced[first]
            own = np.full(int(begin[-1]), 32, np.uint8)
            filled = np.ones(len(own), bool)
            filled[begin[1:] - 1] = False
            own[filled] = data[offsets[first] : offsets[last]]
            starts, ends, hashes = _piece_words(own)
            yield Words(first, np.searchsorted(starts, begin), hashes, starts, ends, own)
        first = last


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of each run of `size` neighbouring words."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)


def sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest value of each window."""
    size = 1
    while 2 * size <= width:
        x, size = pick(x[:-size], x[size:]), 2 * size
    rest = width - size
    return pick(x[: len(x) - rest], x[rest:]) if rest else x


def run_shingles(run: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each text of a run and their bounds.  A text with fewer
    than `size` words has its whole sequence as one, a text without words none."""
    n_words = np.diff(run.bounds)
    counts = np.where(n_words < size, np.minimum(n_words, 1), n_words - size + 1)
    bounds = np.append(0, np.cumsum(counts))
    every = shingles(run.hashes, size)
    text_end = np.repeat(run.bounds[1:], n_words)[: len(every)]
    out = np.zeros(int(bounds[-1]), np.uint64)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    regular = np.ones(len(out), bool)
    regular[bounds[short]] = False
    out[regular] = every[np.arange(size, size + len(every)) <= text_end]
    for i in short:
        out[bounds[i]] = shingles(run.hashes[run.bounds[i] : run.bounds[i + 1]], int(n_words[i]))[0]
    return out, bounds


def shingle_set(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles of one text's words."""
    return np.unique(shingles(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two distinct sorted sets share at least `percent` hundredths of
    their union."""
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < percent * large:
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (small + large - shared)
