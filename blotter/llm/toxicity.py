"""Toxicity scores that don't depend on which group a text mentions.

A logistic regression on the words of a text and on their first letters, which
carry over to inflected forms.  For every labelled text that names a group, a
copy names another one instead; the fit penalises the squared difference of the
two scores, so a neutral mention of a group doesn't count as toxic, even if the
labelled texts that mention it mostly are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles as sh
from blotter.workspace import work_root

#: Words for groups of people; each is swapped for the next of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "citizens", "refugees", "foreigners"),
    ("frauen", "männer"), ("christen", "muslime", "juden"), ("femmes", "hommes"),
    ("chrétiens", "musulmans", "juifs"), ("mujeres", "hombres"), ("cristianos", "musulmanes", "judíos"),
)
#: Labelled documents that the classifier is fitted on, about.
SAMPLE = 15_000
#: Features kept: those whose frequency differs most between the labels.
FEATURES = 4000
PREFIXES = (4, 5, 6)
#: Marks that may stand around a term.
MARKS = string.punctuation + "“”„‘’‚«»‹›…–—¿¡"
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def _hash(word: str) -> np.uint64:
    return sh.words(np.frombuffer(word.encode(), np.uint8))[2][0]


def _swaps(terms: Sequence[Sequence[str]]) -> tuple[np.ndarray, list[str]]:
    """Sorted hashes of the terms, and the term that each one is swapped for."""
    pairs = sorted((_hash(a), b) for line in terms for a, b in zip(line, [*line[1:], line[0]], strict=True))
    return np.array([h for h, _ in pairs], np.uint64), [b for _, b in pairs]


def _prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in PREFIXES: which words are longer, and the hashes of
    their first bytes."""
    sums, at = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
    small = np.arange(256, dtype=np.uint64)
    small[65:91] += np.uint64(32)
    for k in range(max(PREFIXES)):
        np.minimum(starts + k, max(len(data) - 1, 0), out=at)
        sums = sums * np.uint64(0x100000001B3) + small[data[at]] + np.uint64(1)
        if k + 1 in PREFIXES:
            longer = np.flatnonzero(ends - starts > k + 1)
            yield longer, sh.mix(sums[longer] + np.uint64(k))


def _features(run: sh.Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of a run's words in parts: the words' places and hashes."""
    yield np.arange(len(run.hashes)), run.hashes
    yield from _prefixes(run.data, run.starts, run.ends)


def _word_features(word: str) -> list[np.uint64]:
    data = np.frombuffer(word.encode(), np.uint8)
    starts, ends, hashes = sh.words(data)
    return [hashes[0], *(h[0] for _, h in _prefixes(data, starts, ends) if len(h))]


def _marked_terms(run: sh.Words, swaps: dict[str, str]) -> dict[int, list[np.uint64]]:
    """The places of terms with marks around them, and the features of the words
    with the terms swapped and the marks kept."""
    found = {}
    for i in np.flatnonzero(~(_PLAIN[run.data[run.starts]] & _PLAIN[run.data[run.ends - 1]])):
        word = run.data[run.starts[i] : run.ends[i]].tobytes().lower().decode()
        term = word.strip(MARKS)
        if term != word and term in swaps:
            found[int(i)] = _word_features(word.replace(term, swaps[term], 1))
    return found


def _lists(rows: list[np.ndarray | None]) -> pa.Array:
    return pa.array([None if r is None else r.view(np.int64) for r in rows], pa.list_(pa.int64()))


def _selected_only(features: np.ndarray):
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows with none but the selected features."""
        for batch in batches:
            lists = [_lists([None if not x.is_valid else (own := np.asarray(x.values).view(np.uint64))[np.isin(own, features)] for x in batch[name]]) for name in ("features", "swapped")]
            yield pa.RecordBatch.from_arrays([batch["toxic"], *lists], names=["toxic", "features", "swapped"])

    return select


def _sampled(terms: Sequence[Sequence[str]]):
    named, instead = _swaps(terms)
    swaps = {a: b for line in terms for a, b in zip(line, [*line[1:], line[0]], strict=True)}
    instead_features = [np.array(_word_features(b), np.uint64) for b in instead]

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for run in sh.batch_words(batch["text"]):
                parts = list(_features(run))
                place, value = (np.concatenate(x) for x in zip(*parts, strict=True))
                order = np.argsort(place, kind="stable")
                place, value = place[order], value[order]
                found = np.searchsorted(named, run.hashes)
                term = np.minimum(found, len(named) - 1)
                is_term = named[term] == run.hashes
                marked = _marked_terms(run, swaps)
                is_term[list(marked)] = True
                rows, swapped = [], []
                for a, b in zip(run.bounds[:-1], run.bounds[1:], strict=True):
                    low, high = np.searchsorted(place, (a, b))
                    rows.append(np.unique(value[low:high]))
                    at = np.flatnonzero(is_term[a:b]) + a
                    rest = value[low:high][~np.isin(place[low:high], at)] if len(at) else None
                    swapped.append(np.unique(np.concatenate((rest, *(marked.get(int(i), instead_features[term[i]]) for i in at)))) if len(at) else None)
                yield pa.RecordBatch.from_arrays([pa.array(labels[run.first : run.first + len(rows)].astype(np.int32)), _lists(rows), _lists(swapped)], names=["toxic", "features", "swapped"])

    return sample


class ToxicityModel:
    """Weights of the selected features; small enough to go along with each task."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float) -> None:
        order = np.argsort(features)
        self.features, self.weights, self.bias = features[order], weights[order], bias
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[(features >> np.uint64(48)).astype(np.int64)] = True

    def scores(self, run: sh.Words) -> np.ndarray:
        """The probability that each text of a run is toxic."""
        n = len(self.features)
        seen = [np.zeros(0, np.int64)]
        for place, value in _features(run) if n else ():
            maybe = np.flatnonzero(self._maybe[(value >> np.uint64(48)).astype(np.int64)])
            feature = np.minimum(np.searchsorted(self.features, value[maybe]), n - 1)
            hit = self.features[feature] == value[maybe]
            text = np.searchsorted(run.bounds, place[maybe[hit]], "right") - 1
            seen.append(text * n + feature[hit])
        once = np.unique(np.concatenate(seen))
        total = np.bincount(once // max(n, 1), self.weights[once % max(n, 1)] if n else None, minlength=len(run.bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _selected(sampled: DataFrame, toxic: int, clean: int, n: int) -> np.ndarray:
    """The `n` features with the largest log-likelihood ratio between labels,
    of those where it can't well be chance."""
    counts = sampled.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") != 1).alias("b"))

    def part(x: str, of: int) -> Column:
        share = of / (toxic + clean)
        return F.when(F.col(x) > 0, F.col(x) * F.log(F.col(x) / ((F.col("a") + F.col("b")) * share))).otherwise(0.0)

    ratio = 2 * (part("a", toxic) + part("b", clean))
    best = counts.select("feature", ratio.alias("ratio")).where("ratio > 12").orderBy(F.desc("ratio"), "feature").limit(n)
    return np.sort(np.array([r.feature for r in best.collect()], np.int64).view(np.uint64))


def _matrix(rows: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each selected feature that occurs."""
    of_row, values = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
    at = np.minimum(np.searchsorted(features, values), len(features) - 1)
    hit = features[at] == values
    return of_row[hit], at[hit]


def fit_toxicity(labelled: DataFrame, sample: int = SAMPLE, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, penalty: float = 1.0, steps: int = 300) -> ToxicityModel:
    """A model fitted on about `sample` rows of ``text`` and ``toxic`` (0 or 1).

    `penalty` weighs the squared score changes of texts whose `terms` are
    swapped.  Without rows of both labels, every text gets the same score.
    """
    work_root(labelled.sparkSession)
    schema = "toxic int, features array<bigint>, swapped array<bigint>"
    sampled = labelled.where("text is not null and toxic is not null").select("toxic", "text").mapInArrow(_sampled(terms), schema).checkpoint()
    n_toxic, n = sampled.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    if n_toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 5.0 if n_toxic else -5.0)
    features = _selected(sampled, n_toxic, n - n_toxic, FEATURES)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), float(np.log(n_toxic / (n - n_toxic))))
    # Only the selected features of each row reach the driver.
    table = sampled.mapInArrow(_selected_only(features), schema).toArrow()
    toxic = np.array(table["toxic"].to_pylist(), int) == 1
    rows = [np.asarray(x.values).view(np.uint64) for x in table["features"]]
    row, col = _matrix(rows, features)
    named = [i for i, b in enumerate(table["swapped"]) if b.is_valid]
    pair, pair_col, sign = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    if named:
        before = _matrix([rows[i] for i in named], features)
        after = _matrix([np.asarray(table["swapped"][i].values).view(np.uint64) for i in named], features)
        pair, pair_col = np.concatenate((before[0], after[0])), np.concatenate((before[1], after[1]))
        sign = np.repeat([1.0, -1.0], [len(before[0]), len(after[0])])

    weights, bias, n = np.zeros(len(features)), 0.0, len(rows)
    squares, bias_squares = np.full(len(features), 1e-8), 1e-8
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    for _ in range(steps):
        total = np.bincount(row, weights[col], minlength=n) + bias
        error = share * (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic)
        slope = np.bincount(col, error[row], minlength=len(features)) + 1e-4 * weights
        if named:
            change = np.bincount(pair, sign * weights[pair_col], minlength=len(named))
            slope += 2 * penalty / len(named) * np.bincount(pair_col, sign * change[pair], minlength=len(features))
        squares += slope**2
        bias_squares += error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(squares)
        bias -= 0.3 * error.sum() / np.sqrt(bias_squares)
    return ToxicityModel(features, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *keep: Column | str) -> DataFrame:
    """The columns `keep`, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on)
    of each row.  A null text counts as empty and has the score of a text
    without any known word."""
    rows = documents.select(*keep, F.col("text").alias("_text"))
    schema = rows.drop("_text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.concatenate([np.zeros(0), *(model.scores(run) for run in sh.batch_words(batch["_text"]))])
            kept = [batch[i] for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=schema.names)

    return rows.mapInArrow(predict, schema)
