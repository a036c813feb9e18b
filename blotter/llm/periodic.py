"""Periodic runs: stretches of text that repeat one sequence of words.

A run has a period q if words q apart are identical throughout.  Periods are
found scale by scale.  At a scale of k words, the periods above two thirds of k
and up to k are sought: the hashes of all sequences of k words are taken, and
those that are the smallest of some window are marked.  Inside a run of three or
more periods, a window and the one a period later hold the same sequences, so
equal marked hashes lie a period apart, and none lies between them, since k words
can't recur within a shorter distance there.  Each such pair is extended word by
word to the whole run.  The shortest periods, for which no window fits, are found
by comparing all words with those a few places on.

Hashes only propose runs; how far one goes is found by comparing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles as sh

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods up to this one are found by direct comparison.
DIRECT = 8
_BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _word_numbers(run: sh.Words) -> np.ndarray:
    """A number for each word, equal for identical words only."""
    inside = np.zeros(len(run.data) + 1, np.int8)
    inside[run.starts] += 1
    inside[run.ends] -= 1
    letters = run.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    offsets = np.append(0, np.cumsum(run.ends - run.starts))
    words = pa.Array.from_buffers(pa.large_binary(), len(run.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy()


def _sequences(x: np.ndarray, k: int) -> np.ndarray:
    """A hash of each sequence of `k` neighbouring values."""
    up = np.full(len(x), _BASE, np.uint64)
    down = np.full(len(x), pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(sh.mix(x.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(up)))
    return sh.mix((sums[k:] - sums[:-k]) * np.multiply.accumulate(down)[: len(x) - k + 1])


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The positions whose hash is the smallest of some window."""
    least = sh.sliding(hashes, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return np.flatnonzero(sh.sliding(np.concatenate((edge, least, edge)), window, np.maximum) == hashes)


def _direct_runs(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Starts, ends and period of the runs with periods up to DIRECT."""
    for q in range(1, min(DIRECT, len(x) - 1) + 1):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], x[:-q] == x[q:], [False]))))
        starts, ends = edges[::2], edges[1::2] + q
        long = ends - starts >= max(LEAST_WORDS, LEAST_PERIODS * q)
        yield starts[long], ends[long], q


def _extended(x: np.ndarray, at: int, q: int, step: int) -> int:
    """How many places from `at` on, going by `step`, equal those `q` later."""
    n, size = 0, 64
    while True:
        low = at + n if step > 0 else at - n - size + 1
        a, b = max(low, 0), max(min(low + size, len(x) - q), 0)
        same = x[a:b] == x[a + q : b + q]
        differs = np.flatnonzero(~same)
        if len(differs):
            return n + int(differs[0] if step > 0 else len(same) - 1 - differs[-1])
        n += max(0, b - a)
        if b - a < size:
            return n
        size *= 2


def _scale_runs(x: np.ndarray, shorter: int, k: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the runs with periods above `shorter` and up to `k`."""
    window = 2 * (shorter + 1) - k + 1
    if len(x) < k + window:
        return
    hashes = _sequences(x, k)
    marked = _minimizers(hashes, window)
    marked = marked[np.argsort(hashes[marked], kind="stable")]
    apart = np.diff(marked)
    seed = np.flatnonzero((hashes[marked[1:]] == hashes[marked[:-1]]) & (apart > shorter) & (apart <= k))
    if not len(seed):
        return
    at, period = marked[seed], apart[seed]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    # Pairs of one period that overlap belong to one run.
    first = np.flatnonzero(np.append(True, (np.diff(period) != 0) | (np.diff(at) > k)))
    for i, j in zip(first, np.append(first[1:], len(at)) - 1, strict=True):
        q = int(period[i])
        start = int(at[i]) - _extended(x, int(at[i]) - 1, q, -1)
        end = int(at[j]) + _extended(x, int(at[j]), q, 1) + q
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * q):
            yield start, end, q


def periodic_runs(x: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of the runs of neighbouring texts,
    text i holding the word numbers from bounds[i] to bounds[i + 1]."""
    sizes = np.diff(bounds)
    found = [np.zeros((0, 3), np.int64)]
    # A value of its own after each text, so that no run goes on into the next.
    place = np.arange(len(x)) + np.repeat(np.arange(len(sizes)), sizes)
    values = -1 - np.arange(len(x) + len(sizes))
    values[place] = x
    origin = np.zeros(len(values), np.int64)
    origin[place] = np.arange(len(x))
    sizes = sizes + 1
    keep = np.repeat(sizes > LEAST_WORDS, sizes)
    shorter, k = 0, DIRECT
    while True:
        values, origin, sizes = values[keep], origin[keep], sizes[sizes > max(LEAST_WORDS, LEAST_PERIODS * (shorter + 1))]
        if not len(values):
            break
        if not shorter:
            runs = [np.stack((a, b, np.full(len(a), q)), axis=1) for a, b, q in _direct_runs(values)]
        else:
            runs = [np.array(run)[None] for run in _scale_runs(values, shorter, k)]
        for run in runs:
            if len(run):
                start = origin[run[:, 0]]
                found.append(np.stack((start, start + run[:, 1] - run[:, 0], run[:, 2]), axis=1))
        shorter, k = k, k + k // 2
        keep = np.repeat(sizes > LEAST_PERIODS * (shorter + 1), sizes)
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch also repeats at the multiples of its period; the smallest counts.
    new = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]
    return runs[new, 0], runs[new, 1], runs[new, 2]


def _collapsed(run: sh.Words, starts: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> pa.Array:
    """The texts with the first period of each run only, their words joined by
    single spaces."""
    n = len(run.starts)
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts + periods, 1)
    np.add.at(depth, ends, -1)
    kept = np.cumsum(depth[:-1]) == 0
    data = np.append(run.data, np.uint8(32))
    edges = np.zeros(len(data) + 1, np.int8)
    edges[run.starts[kept]] += 1
    # The byte after a kept word is white space and becomes the space between words.
    edges[run.ends[kept] + 1] -= 1
    out = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    sizes = np.append(0, np.cumsum(np.where(kept, run.ends - run.starts + 1, 0)))
    out[sizes[1:][kept] - 1] = 32
    begin = sizes[run.bounds]
    # Without the space after a text's last word.
    last = np.zeros(len(out), bool)
    last[begin[1:][np.diff(begin) > 0] - 1] = True
    offsets = begin - np.append(0, np.cumsum(np.diff(begin) > 0))
    return pa.Array.from_buffers(pa.large_string(), len(begin) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(out[~last])])


def collapse_runs(documents: DataFrame, *keep: Column | str) -> DataFrame:
    """The columns `keep`, ``runs`` and ``collapsed`` of each row.

    ``runs`` lists the periodic runs of ``text`` by start, then period: number of
    the first word (from 0), words, and words of the smallest period.  A run has at
    least 24 words and three periods, and goes as far as its period does; runs may
    overlap.  ``collapsed`` has the words that no run repeats, joined by
    single spaces.

    A null or empty text has no runs and an empty ``collapsed``.  Words are
    compared exactly, capitals included.  Rows don't depend on each other:
    repeated ones are returned as often as they come.
    """
    rows = documents.select(*keep, F.col("text").alias("_text"))
    schema = rows.drop("_text").withColumns({"runs": F.lit(None).cast(RUNS), "collapsed": F.lit("")}).schema

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in sh.batch_words(batch["_text"]):
                starts, ends, periods = periodic_runs(_word_numbers(run), run.bounds)
                text = np.searchsorted(run.bounds, starts, "right") - 1
                offsets = np.searchsorted(text, np.arange(len(run.bounds))).astype(np.int32)
                fields = [pa.array(x.astype(np.int64)) for x in (starts - run.bounds[text], ends - starts, periods)]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                kept = [batch[i].slice(run.first, len(run.bounds) - 1) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, lists, _collapsed(run, starts, ends, periods).cast(pa.string())], names=schema.names)

    return rows.mapInArrow(collapse, schema)
