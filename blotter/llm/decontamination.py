"""Benchmark passages inside documents, found by SimHash windows.

Each word casts its 64 hash bits as votes; the majority over a window is the
window's fingerprint.  Benchmark items are indexed by the fingerprints of all
their windows, a little shorter than the item, so a document's windows need to
start at every fourth word only: whatever the place of a copied item, one of
them lies wholly inside it and equals one in the index.

Fingerprints are cut into four blocks of 16 bits.  Two that differ in at most
seven bits differ in at most one bit in one block, and each fingerprint is
filed under every such value, so none within that radius is missed.  Candidates
are confirmed on their exact shingles, weighted by how often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles as sh

PERCENT = 75
RADIUS = 7
STRIDE = 4
#: Items indexed at once (about 5 KB each); a larger benchmark takes more passes.
ITEMS_AT_ONCE = 20_000


def _window(n_words: int) -> tuple[int, int]:
    """Window size and stride for an item of so many words."""
    if n_words < 11:
        return n_words, 1
    step = max(STRIDE, 1 << (n_words.bit_length() - 2))
    return max(2 * STRIDE, (n_words - STRIDE + 1) // step * step), STRIDE


def _votes(hashes: np.ndarray, stride: int) -> np.ndarray:
    """For each run of `stride` words, how many have each of the 64 bits set."""
    n = len(hashes) // stride
    bits = np.unpackbits(hashes[: n * stride].view(np.uint8)).reshape(n, stride, 64)
    out = bits[:, 0].astype(np.uint8 if stride == 1 else np.uint16)
    for k in range(1, stride):
        out += bits[:, k]
    return out


def _fingerprints(votes: np.ndarray, stride: int, size: int) -> np.ndarray:
    """The fingerprint of the window of `size` words from each run on."""
    runs, total, done = size // stride, None, 0
    power, width = votes.astype(np.uint16) if size > 255 else votes.astype(np.uint8), 1
    n = len(votes) - runs + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    while True:
        if runs & width:
            part = power[done : done + n]
            total = part.copy() if total is None else total + part
            done += width
        if done == runs:
            break
        power, width = power[:-width] + power[width:], 2 * width
    return np.packbits((total > size // 2).ravel()).view(np.uint64)


class _Index(NamedTuple):
    """The windows of all items of one window size."""

    size: int
    stride: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    entries: list[np.ndarray]
    starts: list[np.ndarray]


def _index(size: int, stride: int, windows: list[tuple[np.ndarray, int]]) -> _Index:
    prints = np.concatenate([p for p, _ in windows])
    item = np.concatenate([np.full(len(p), k) for p, k in windows])
    offset = np.concatenate([np.arange(len(p)) for p, _ in windows])
    near = np.append(0, 1 << np.arange(16)).astype(np.uint16)
    entries, starts = [], []
    for block in prints.view(np.uint16).reshape(-1, 4).T:
        values = (block[:, None] ^ near).ravel()
        order = np.argsort(values, kind="stable")
        entries.append(order // len(near))
        starts.append(np.searchsorted(values[order], np.arange(65537)))
    return _Index(size, stride, prints, item, offset, entries, starts)


def _similarity(a: np.ndarray, b: np.ndarray, size: int) -> float:
    """Shared over joint weight of two texts' shingles, each weighted by its count."""
    (x, n), (y, m) = (np.unique(sh.shingles(w, min(size, len(w))), return_counts=True) for w in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / (int(n.sum() + m.sum()) - shared)


def _scan(items: list[tuple[int, np.ndarray]], percent: int, size: int, radius: int):
    by_size: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
    for k, (_, words) in enumerate(items):
        width, stride = _window(len(words))
        sums = _votes(words, 1)
        by_size.setdefault((width, stride), []).append((_fingerprints(sums, 1, width), k))
    indexes = [_index(*key, windows) for key, windows in sorted(by_size.items())]
    lengths = np.array([len(words) for _, words in items])

    def candidates(hashes: np.ndarray) -> np.ndarray:
        """Rows of (first word of the aligned item, item, first word of the window, its size)."""
        found, votes = [np.zeros((0, 4), np.int64)], {}
        for x in indexes:
            if x.stride not in votes:
                votes[x.stride] = _votes(hashes, x.stride)
            prints = _fingerprints(votes[x.stride], x.stride, x.size)
            for k, block in enumerate(prints.view(np.uint16).reshape(-1, 4).T):
                low = x.starts[k][block]
                n = x.starts[k][block.astype(np.int64) + 1] - low
                at = np.flatnonzero(n)
                n, low = n[at], low[at]
                entry = x.entries[k][np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                at = np.repeat(at, n)
                near = np.bitwise_count(prints[at] ^ x.prints[entry]) <= radius
                at, entry = at[near] * x.stride, entry[near]
                found.append(np.stack((at - x.offset[entry], x.item[entry], at, np.full(len(at), x.size)), axis=1))
        return np.concatenate(found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            rows = []
            for run in sh.batch_words(batch["text"]):
                found = candidates(run.hashes)
                text = np.searchsorted(run.bounds, found[:, 2], "right") - 1
                inside = found[:, 2] + found[:, 3] <= run.bounds[text + 1]
                spans = np.unique(np.stack((text, found[:, 1], found[:, 0]), axis=1)[inside], axis=0)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for i, k, start in spans.tolist():
                    low, high = max(start, int(run.bounds[i])), min(start + int(lengths[k]), int(run.bounds[i + 1]))
                    alike = _similarity(run.hashes[low:high], items[k][1], size)
                    if 100 * alike >= percent and alike > best.get((i, k), (0.0, 0))[0]:
                        best[i, k] = alike, low - int(run.bounds[i])
                rows += [(int(ids[run.first + i]), items[k][0], at, int(lengths[k]), alike) for (i, k), (alike, at) in best.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return scan


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = PERCENT, size: int = sh.SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row for each document and benchmark item that occurs in it.

    ``doc_id``, ``item_id``, ``first_word`` (from 0) and ``n_words`` of the
    best match and its ``similarity``, which is at least `percent` hundredths.
    Case of A-Z and the kind of white space make no difference.

    Null and blank texts and items match nothing; nor do rows without an id.
    An item or document that comes twice matches twice.  Other columns are
    ignored.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    tests = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"
    passes = max(1, -(-tests.count() // ITEMS_AT_ONCE))
    found = None
    for k in range(passes):
        part = tests.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        items = [(r.item_id, sh.words(np.frombuffer(r.text.encode(), np.uint8))[2]) for r in part]
        rows = texts.mapInArrow(_scan([x for x in items if len(x[1])], percent, size, radius), schema)
        found = rows if found is None else found.unionByName(rows)
    return found
