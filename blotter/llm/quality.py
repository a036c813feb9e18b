"""Document quality by a factorisation machine.

A text is described by its words, hashed into buckets, by statistics of its
structure (length, word and line lengths, capitals, digits, marks, repetition) and
by whatever numbers about it the caller adds.  Besides a weight for each feature,
the machine has a short vector for each, and the inner product of two features'
vectors is the weight of both occurring together.  The sum over all pairs follows
from the square of the features' summed vectors less the sum of their squares, so a
text's score takes time in proportion to its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles as sh

#: Buckets that words are hashed into.
BUCKETS = 2048
#: Labelled documents that the machine is fitted on, about.
SAMPLE = 8000
#: Length of each feature's vector.
RANK = 8
#: Steps into which the range of each statistic is divided.
STEPS = 8
#: Texts described at once.
GROUP = 256
_CAPITAL, _DIGIT, _MARK = (np.zeros(256, np.int64) for _ in range(3))
_CAPITAL[65:91] = _DIGIT[48:58] = 1
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1


def _statistics(run: sh.Words, first: int, last: int) -> np.ndarray:
    """A row of structure statistics for each of the run's texts from `first`
    to `last`; zeros for a text without words."""
    bounds = run.bounds[first : last + 1]
    n = np.diff(bounds)
    out = np.zeros((len(n), 9))
    full = np.flatnonzero(n > 0)
    if not len(full):
        return out
    low, high = run.starts[bounds[:-1][full]], run.ends[bounds[1:][full] - 1]
    data = run.data[low[0] : high[-1]]

    def share(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return (sums[high - low[0]] - sums[low - low[0]]) / (high - low)

    text = np.repeat(np.arange(len(n)), n)
    hashes = run.hashes[bounds[0] : bounds[-1]]
    order = np.lexsort((hashes, text))
    new = np.append(True, (np.diff(text[order]) != 0) | (np.diff(hashes[order]) != 0))
    distinct = np.bincount(text[order][new], minlength=len(n))[full]
    out[full] = np.stack((
        np.log(n[full]), (high - low) / n[full], distinct / n[full], np.log1p(distinct),
        *(share(x) for x in (_CAPITAL[data], _DIGIT[data], _MARK[data], data == 10, data > 127))), axis=1)
    return out


def _described(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts: the first one's index, and for each text its statistics and
    a row of length 1 with the root of how often each bucket's words occur."""
    for run in sh.batch_words(column):
        for first in range(0, len(run.bounds) - 1, GROUP):
            last = min(first + GROUP, len(run.bounds) - 1)
            bounds = run.bounds[first : last + 1]
            bucket = (run.hashes[bounds[0] : bounds[-1]] % np.uint64(BUCKETS)).astype(np.int64)
            counts = np.bincount(np.repeat(np.arange(last - first), np.diff(bounds)) * BUCKETS + bucket, minlength=(last - first) * BUCKETS)
            rows = np.sqrt(counts.reshape(-1, BUCKETS).astype(np.float32))
            rows /= np.maximum(np.sqrt((rows**2).sum(axis=1, keepdims=True)), np.float32(1e-9))
            yield run.first + first, _statistics(run, first, last), rows


def _numbers(batch: pa.RecordBatch, first: int, rows: int) -> np.ndarray:
    """The caller's numbers about texts, one column each."""
    return np.nan_to_num(batch["_numbers"].slice(first, rows).flatten().to_numpy().reshape(rows, -1))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, statistics, rows in _described(batch["text"]):
            known = np.hstack((statistics, _numbers(batch, first, len(rows))))
            packed = [pa.array([r.tobytes() for r in x], pa.binary()) for x in (known, rows.astype(np.float16))]
            yield pa.RecordBatch.from_arrays([batch["label"].slice(first, len(rows)), *packed], names=["label", "known", "words"])


def _with_numbers(rows: DataFrame, numbers: Sequence[Column | str], *columns: Column | str) -> DataFrame:
    values = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(0.0)) for c in numbers]
    return rows.select(*columns, F.array(*values).cast("array<double>").alias("_numbers"))


class QualityModel:
    """A fitted factorisation machine; small enough to go along with each task."""

    def __init__(self, known: np.ndarray, words: np.ndarray, good: np.ndarray, rounds: int = 150) -> None:
        self.edges = np.quantile(known, np.arange(1, STEPS) / STEPS, axis=0)
        x = self._features(known, words)
        random = np.random.Generator(np.random.PCG64(7))
        # The first column holds the features' weights, the others their vectors.
        self.weights = random.normal(0, 0.05, (x.shape[1], RANK + 1)).astype(np.float32)
        self.weights[:, 0] = 0
        share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
        self.bias = float(np.log(share / (1 - share)))
        if good.all() or not good.any():
            self.weights[:] = 0
            return
        squares, slopes = np.zeros_like(self.weights), np.zeros_like(self.weights)
        x2 = x**2
        for t in range(1, rounds + 1):
            total, sums = self._total(x, x2)
            error = ((1 / (1 + np.exp(-total)) - good) / len(x)).astype(np.float32)
            slope = x.T @ np.column_stack((error, error[:, None] * sums))
            slope[:, 1:] -= (x2.T @ error)[:, None] * self.weights[:, 1:]
            slope += np.float32(1e-5) * self.weights
            slopes = 0.9 * slopes + 0.1 * slope
            squares = 0.99 * squares + 0.01 * slope**2
            self.weights -= (0.05 * (slopes / (1 - 0.9**t)) / (np.sqrt(squares / (1 - 0.99**t)) + 1e-7)).astype(np.float32)
            self.bias -= float(error.sum())

    def _features(self, known: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The words' row and, for each statistic, a 1 for the step it lies in."""
        steps = np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges.T, known.T, strict=True)], axis=1)
        marks = np.zeros((len(known), steps.shape[1] * STEPS), np.float32)
        np.put_along_axis(marks, steps + np.arange(steps.shape[1]) * STEPS, 1 / np.sqrt(steps.shape[1]), axis=1)
        return np.hstack((words.astype(np.float32), marks))

    def _total(self, x: np.ndarray, x2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = x @ self.weights
        pairs = (both[:, 1:] ** 2).sum(axis=1) - x2 @ (self.weights[:, 1:] ** 2).sum(axis=1)
        return np.clip(self.bias + both[:, 0] + pairs / 2, -30, 30), both[:, 1:]

    def scores(self, known: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The probability that each text is a good one."""
        x = self._features(known, words)
        return 1 / (1 + np.exp(-self._total(x, x**2)[0].astype(float)))


def fit_quality(labelled: DataFrame, numbers: Sequence[Column | str] = ()) -> QualityModel | None:
    """A model of ``label`` (1: good, 0: not), fitted on all rows given, whose
    number the caller bounds (SAMPLE serves well); None without any.

    `numbers` are numeric columns that describe a text besides its words.  Rows
    with a null text or label are left out.  If all labels are equal, every text
    gets the same score.
    """
    rows = _with_numbers(labelled.where("text is not null and label is not null"), numbers, "text", F.col("label").cast("int").alias("label"))
    table = rows.mapInArrow(_sampled, "label int, known binary, words binary").toArrow()
    if not table.num_rows:
        return None
    known, words = (np.stack([np.frombuffer(b.as_buffer(), kind) for b in table[name]]) for name, kind in (("known", np.float64), ("words", np.float16)))
    return QualityModel(known, words, table["label"].to_numpy() == 1)


def score_quality(documents: DataFrame, model: QualityModel | None, *keep: Column | str, numbers: Sequence[Column | str] = (), threshold: float = 0.5) -> DataFrame:
    """The columns `keep`, ``score`` (0 to 1) and ``predicted`` (1 from
    `threshold` on) of each row.

    `numbers` are those that the model was fitted with.  A null text counts as
    empty.  Without a model every score is 0.5.  Repeated rows are returned as often
    as they come.
    """
    rows = _with_numbers(documents, numbers, *keep, F.col("text").alias("_text"))
    schema = rows.drop("_text", "_numbers").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.full(batch.num_rows, 0.5)
            for first, statistics, words in _described(batch["_text"]) if model else ():
                known = np.hstack((statistics, _numbers(batch, first, len(words))))
                score[first : first + len(words)] = model.scores(known, words)
            kept = [batch[i] for i in range(batch.num_columns - 2)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=schema.names)

    return rows.mapInArrow(predict, schema)
