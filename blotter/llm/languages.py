"""Language identification in two steps: the family, then the language.

One linear support vector machine for each family tells it from the others;
within a family, one for each pair of languages separates the close relatives,
and the language that wins most pairs is taken.  Texts are described by the
relative frequencies of their byte trigrams, over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm import shingles as sh

#: Languages by family (ISO 639-1).  Any other is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
DIMENSIONS = 2048
#: Documents of each language that the classifiers are fitted on, about.
SAMPLE = 1000
UNKNOWN = "und"

# Capitals count as small letters; digits, marks and white space as one space.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Runs of texts: the first one's index, and a row of trigram frequencies
    for each, of length 1 (a text without trigrams has zeros)."""
    data, offsets = sh.texts(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = min(n, first + 256, max(first + 1, int(np.searchsorted(offsets, offsets[first] + sh.PIECE, "right")) - 1))
        counts = np.zeros((last - first) * DIMENSIONS)
        for low in range(int(offsets[first]), int(offsets[last]), sh.PIECE):
            high = min(low + sh.PIECE + 2, int(offsets[last]))
            x = _FOLD[data[low:high]]
            if len(x) < 3:
                continue
            grams = (x[:-2] * np.uint32(0x9E3779B1) + x[1:-1] * np.uint32(0x85EBCA77) + x[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(21)
            edges = np.clip(offsets[first : last + 1] - low, 0, len(x))
            inside = np.repeat(np.arange(last - first), np.diff(edges))[: len(grams)]
            whole = np.arange(len(grams)) + 2 < edges[1:][inside]
            counts += np.bincount((inside * DIMENSIONS + grams)[whole], minlength=len(counts))
        rows = np.sqrt(counts.reshape(-1, DIMENSIONS))
        yield first, rows / np.maximum(np.sqrt((rows**2).sum(axis=1, keepdims=True)), 1e-9)
        first = last


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows in _features(batch["text"]):
            packed = pa.array([r.tobytes() for r in rows.astype(np.float16)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["lang"].slice(first, len(rows)), packed], names=["lang", "features"])


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and bias that minimise the squared hinge loss for labels -1 and
    1, each class weighing the same, by accelerated gradient steps."""
    x, y = np.hstack((x, np.ones((len(x), 1)))).astype(np.float32), y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - np.float32(0.25) * (np.float32(penalty) * ahead - 2 * ((share * y * slack) @ x))
        ahead = new + np.float32(t / (t + 3)) * (new - w)
        w = new
    return w


class LanguageModel:
    """Fitted machines; small enough to go along with each task."""

    def __init__(self, x: np.ndarray, languages: np.ndarray) -> None:
        family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
        known = sorted(set(languages.tolist()))
        family = np.array([family_of.get(lang, lang) for lang in languages.tolist()])
        self.families = sorted({family_of.get(lang, lang) for lang in known})
        self.members = [[lang for lang in known if family_of.get(lang, lang) == f] for f in self.families]
        several = len(self.families) > 1
        self.by_family = [linear_svm(x, np.where(family == f, 1.0, -1.0)) for f in self.families] if several else []
        self.by_pair = {}
        for a, b in (pair for group in self.members for pair in combinations(group, 2)):
            both = (languages == a) | (languages == b)
            self.by_pair[a, b] = linear_svm(x[both], np.where(languages[both] == a, 1.0, -1.0))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language and a score from 0 to 1."""
        x = np.hstack((x, np.ones((len(x), 1))))
        chosen, margin = np.zeros(len(x), int), np.full(len(x), np.inf)
        if self.by_family:
            margins = x @ np.stack(self.by_family, axis=1)
            chosen, margin = margins.argmax(axis=1), margins.max(axis=1)
        out = np.empty(len(x), object)
        for f, group in enumerate(self.members):
            own = np.flatnonzero(chosen == f)
            wins, least = np.zeros((len(own), len(group))), np.full((len(own), len(group)), np.inf)
            for i, j in combinations(range(len(group)), 2):
                m = x[own] @ self.by_pair[group[i], group[j]]
                wins[:, i] += m > 0
                wins[:, j] += m <= 0
                least[:, i], least[:, j] = np.minimum(least[:, i], m), np.minimum(least[:, j], -m)
            best = wins.argmax(axis=1)
            out[own] = np.array(group, object)[best]
            margin[own] = np.minimum(margin[own], least[np.arange(len(own)), best])
        return out, 1 / (1 + np.exp(-4 * np.clip(margin, -50, 50)))


def fit_languages(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in ``lang``, fitted on about `sample` documents
    of each, picked by a hash of doc_id; None without any labelled text."""
    labelled = documents.select("doc_id", "text", "lang").where("doc_id is not null and text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, sample / n))))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    rows = labelled.where(picked).select("text", "lang").mapInArrow(_sampled, "lang string, features binary").toArrow()
    if not rows.num_rows:
        return None
    x = np.stack([np.frombuffer(b.as_py(), np.float16) for b in rows["features"]]).astype(np.float32)
    return LanguageModel(x, np.array(rows["lang"].to_pylist(), object))


def identify_languages(documents: DataFrame, model: LanguageModel | None, *keep: Column | str) -> DataFrame:
    """The columns `keep`, ``lang_pred`` and ``score`` (0 to 1) of each row.

    The prediction is `und` with score 0 where the text is null or has no
    letter, and everywhere if there is no model.  Repeated rows are returned as
    often as they come.
    """
    rows = documents.select(*keep, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_text"))
    schema = rows.drop("_text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["_text"]
            lang, score = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
            for first, x in _features(column) if model else ():
                lang[first : first + len(x)], score[first : first + len(x)] = model.predict(x)
            blank = column.is_null().to_numpy(zero_copy_only=False)
            lang[blank], score[blank] = UNKNOWN, 0
            kept = [batch[i] for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(lang, pa.string()), pa.array(score)], names=schema.names)

    return rows.mapInArrow(predict, schema)
