"""Periodic runs against a search of every period, on small made-up texts."""

import random
import re

import pytest

from blotter.llm import periodic


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(24, 3 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def _collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _text(rng):
    """Repeated sequences of few different words, with other words between them."""
    words = []
    for _ in range(rng.randrange(7)):
        unit = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.choice([1, 2, 5, 8, 9, 12, 13, 18, 19, 30, 47]))
        words += (unit * 7)[: int(len(unit) * rng.uniform(1, 7))] + rng.choices("XYxyé", k=rng.randrange(9))
    return "".join(w + rng.choice([" ", "\n", " \t"]) for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    giant = " ".join(str(i % 6001) for i in range(20_000))
    return list(enumerate([_text(rng) for _ in range(400)] + [None, "", " \n", "a", "a " * 24, "a " * 23, "A a " * 12, giant]))


def test_runs_match_brute_force(spark, rows):
    schema = "doc_id long, text string, runs int, collapsed int"
    documents = spark.createDataFrame([(i, t, 1, 2) for i, t in rows] + [(0, rows[0][1], 1, 2)], schema).repartition(3)
    got = periodic.collapse_runs(documents, "doc_id").collect()
    assert len(got) == len(rows) + 1
    texts = dict(rows)
    for r in got:
        words = _words(texts[r.doc_id])
        runs = _runs(words) if len(words) < 5000 else [(0, len(words), 6001)]
        assert [tuple(x) for x in r.runs] == runs
        assert r.collapsed == _collapsed(words, runs)
    assert sum(len(r.runs) for r in got) > 300


def test_no_documents(spark):
    assert periodic.collapse_runs(spark.createDataFrame([], "doc_id long, text string"), "doc_id").count() == 0
