"""Multinomial logistic regression learned in a few passes over the examples.

An example is the set of features that it has (``slots``, numbers from 0), one
measured value of at most 1 (``amount``) and its class (``label``, from 0).  In
a pass every task improves its own copy of the coefficients with each few
hundred of its examples, and the pass ends with the mean of the copies.  So a
pass brings many steps, where a gradient over all examples brings one, and
large tables need fewer passes than small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Examples per step.
STEP = 256
#: How far a coefficient's first step goes; later ones are shorter.
RATE = 0.5
#: Tasks that add up the copies of the coefficients.
ADDERS = 8

_COPY = "coefficients binary, squares binary, loss double, examples bigint"


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
    """The examples of each step as a matrix, with the coefficients' rows that
    its columns stand for; the last two are the amount and a constant."""
    ends, slots = batch["slots"].offsets.to_numpy(), batch["slots"].values.to_numpy()
    amount = batch["amount"].to_numpy()
    for start in range(0, batch.num_rows, STEP):
        stop = min(start + STEP, batch.num_rows)
        seen, column = np.unique(slots[ends[start]:ends[stop]], return_inverse=True)
        x = np.zeros((stop - start, len(seen) + 2), np.float32)
        x[np.repeat(np.arange(stop - start), np.diff(ends[start:stop + 1])), column] = 1
        x[:, -2], x[:, -1] = amount[start:stop], 1
        yield x, np.append(seen, (-2, -1)), slice(start, stop)


def _improved(coefficients: np.ndarray, squares: np.ndarray, penalty: float) -> Callable:
    """A task's copy of the coefficients after its examples, times their number.

    Each coefficient's steps shorten with the squares of its gradients so far."""
    def improve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, s, loss, n = coefficients.copy(), squares.copy(), 0.0, 0
        for batch in batches:
            labels = batch["label"].to_numpy()
            for x, rows, which in _steps(batch):
                own, each, label = w[rows], np.arange(len(x)), labels[which]
                p = x @ own
                p -= p.max(axis=1, keepdims=True)
                np.exp(p, out=p)
                p /= p.sum(axis=1, keepdims=True)
                loss -= float(np.log(np.maximum(p[each, label], 1e-30)).sum())
                p[each, label] -= 1
                # Penalised as if every feature had unit variance.
                variance = np.einsum("ij,ij->j", x, x) / len(x) - x.mean(axis=0) ** 2
                gradient = x.T @ p / len(x) + penalty * variance[:, None] * own
                s[rows] += gradient ** 2
                w[rows] = own - RATE * gradient / np.sqrt(s[rows] + 1e-12)
                n += len(x)
        if n:
            yield _copy(w.astype(np.float64) * n, s.astype(np.float64) * n, loss, n)
    return improve


def _copy(w: np.ndarray, s: np.ndarray, loss: float, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"coefficients": [w.tobytes()], "squares": [s.tobytes()], "loss": [loss], "examples": [n]})


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for w, s, loss, n in zip(*batch.to_pydict().values()):
            copy = np.frombuffer(w), np.frombuffer(s), loss, n
            total = copy if total is None else tuple(a + b for a, b in zip(total, copy))
    if total:
        yield _copy(*total)


def fit(examples: DataFrame, features: int, classes: int, penalty: float, max_passes: int, tol: float = 0.01) -> np.ndarray:
    """Coefficients by feature and class; the last two rows are those of the
    amount and the constant.

    Passes end when one lowers the mean loss by less than ``tol`` of it.  Tasks
    take their examples in the given order, which should be a mixed one."""
    w = s = np.zeros((features + 2, classes), np.float32)
    before = np.inf
    for _ in range(max_passes):
        copies = examples.mapInArrow(_improved(w, s, penalty), _COPY).repartition(ADDERS).mapInArrow(_added, _COPY)
        total, = _added(copies.toArrow().to_batches())
        w, s, loss, n = (column[0].as_py() for column in total.columns)
        w, s = ((np.frombuffer(a) / n).astype(np.float32).reshape(features + 2, classes) for a in (w, s))
        if before - loss / n < tol * before:
            break
        before = loss / n
    return w


def likeliest(coefficients: np.ndarray, key: str) -> Callable:
    """For ``mapInArrow``: ``key`` and the likeliest class of each example."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, rows, which in _steps(batch):
                best = (x @ coefficients[rows]).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([batch[key][which], pa.array(best, pa.int32())], [key, "label"])
    return score
