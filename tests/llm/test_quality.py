"""The quality machine on made-up texts: held-out accuracy, interactions, odd rows."""

import random

import numpy as np

from blotter.llm import quality

SCHEMA = "doc_id long, text string, label int, score string, n_chars long"


def _rows(n, seed):
    """Good texts use the words of either of two topics; mixtures of both are bad."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 2
        halves = [rng.randrange(2)] * 2 if label else [0, 1]
        words = [f"topic{h}word{rng.randrange(30)}" for h in halves for _ in range(20)]
        rows.append((i, " ".join(rng.sample(words, 40)), label, "x", 5))
    return rows


def test_pairs_of_features_decide(spark):
    labelled = spark.createDataFrame(_rows(1200, 1), SCHEMA)
    held_out = _rows(300, 2)
    model = quality.fit_quality(labelled, numbers=["n_chars"])
    got = quality.score_quality(spark.createDataFrame(held_out, SCHEMA).repartition(3), model, "doc_id", "label", numbers=["n_chars"]).collect()
    # No single word tells the labels apart, so a linear model is right for half of them.
    assert np.mean([r.predicted == r.label for r in got]) > 0.95
    assert all(r.predicted == (r.score >= 0.5) for r in got)


def test_odd_texts_have_a_score(spark):
    odd = [(1, None, None, "x", None), (2, "", 1, "x", 0), (3, " \n", 0, "x", 1), (4, "one", 1, "x", 3), (4, "one", 1, "x", 3), (5, "word " * 300_000, 0, "x", 9)]
    table = spark.createDataFrame(odd, SCHEMA)
    model = quality.fit_quality(table, numbers=["n_chars"])
    got = quality.score_quality(table, model, "doc_id", numbers=["n_chars"], threshold=0.3).collect()
    assert len(got) == len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert got[3].score == got[4].score


def test_without_labels_or_rows(spark):
    table = spark.createDataFrame(_rows(4, 3), SCHEMA)
    assert quality.fit_quality(table.where("label is null")) is None
    assert {r.score for r in quality.score_quality(table, None, "doc_id").collect()} == {0.5}
    alike = quality.fit_quality(table.where("label = 1"))
    assert len({r.score for r in quality.score_quality(table, alike, "doc_id").collect()}) == 1
    assert quality.score_quality(table.limit(0), alike, "doc_id").count() == 0
