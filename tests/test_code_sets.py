"""Frequent sets of MO codes against a count of every set, on made-up reports."""

import random
from collections import Counter
from itertools import combinations

from blotter.plans import mo_codes


def test_code_sets_equal_a_count_of_all_sets(spark):
    rng = random.Random(2)
    rows = [(i % 380, " ".join(rng.choices("ABCDEFGHI", k=rng.randrange(1, 8)))) for i in range(400)] + [(1000, None), (1001, " ")]
    sets = {}
    for i, codes in rows:
        sets.setdefault(i, set()).update((codes or "").split())
    counts = Counter(" ".join(c) for codes in sets.values() for k in range(3, 10) for c in combinations(sorted(codes), k))
    got = mo_codes.frequent_mo_code_sets(spark.createDataFrame(rows, "dr_no long, mocodes string"), share=0.05).collect()
    least = 0.05 * sum(map(bool, sets.values()))
    assert {r.mo_codes: r.n for r in got} == {c: n for c, n in counts.items() if n >= max(least, 5)}
    assert all(r.size == len(r.mo_codes.split()) for r in got)
    assert mo_codes.frequent_mo_code_sets(spark.createDataFrame([], "dr_no long, mocodes string")).count() == 0
