"""Misspelt addresses, distinct addresses by period and level shifts, each against
brute force."""

import datetime as dt
import itertools
import random
import re

import numpy as np
import pytest

from blotter import queries
from blotter.plans import addresses, trends
from blotter.sources import load_incidents
from blotter.tables import read_reports


def _one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _suspects(numbers):
    found = set()
    for a, b in itertools.combinations(sorted(numbers), 2):
        x, y = a.split(" "), b.split(" ")
        if len(x) != len(y):
            continue
        differ = [(p, q) for p, q in zip(x, y) if p != q]
        if len(differ) == 1 and all(re.fullmatch(r"[^\W\d_]{4,}", w) for w in differ[0]) and _one_letter_apart(*differ[0]):
            first, second = (b, a) if len(numbers[b]) > len(numbers[a]) else (a, b)
            found.add((first, second, len(numbers[first]), len(numbers[second])))
    return found


def test_misspelt_addresses_match_brute_force(spark):
    rng = random.Random(2)
    names = ["MAIN", "MAINE", "MAN", "OAKS", "PEÑASCO", "PENASCO", "PEASCO", "SPRING", "SPRNG", "SPRINGS", "7TH", "8TH", "MAIN-", "OAKSS"]
    rows = [(rng.randrange(40), f"{rng.choice([100, 101])}  {rng.choice(names)} {rng.choice(['ST', 'AVE', rng.choice(names)])}".title()) for _ in range(600)]
    rows += [*rows[:50], (1, ""), (2, None), (3, "MAIN"), (4, " main  "), (5, "MAIM")]
    numbers = {}
    for n, place in rows:
        if place is not None:
            numbers.setdefault(" ".join(place.upper().split()), set()).add(n)
    got = addresses.misspelt_addresses(spark.createDataFrame(rows, "dr_no long, location string")).collect()
    assert len(got) == len({tuple(r) for r in got}) > 50
    assert {tuple(r) for r in got} == _suspects(numbers)


def test_stored_sketches_answer_any_range(spark, sf_mid, tmp_path):
    reports = read_reports(spark, sf_mid)
    path = str(tmp_path / "daily")
    addresses.write_daily_locations(load_incidents(reports, "location"), path)
    known = {(r.occurred_date, " ".join(r.location.upper().split())) for r in load_incidents(reports, "location").select("occurred_date", "location").where("occurred_date is not null").distinct().collect()}
    ranges = [(dt.date(2020, 1, 1), dt.date(2025, 12, 31)), (dt.date(2023, 5, 7), dt.date(2023, 5, 9)), (dt.date(1999, 1, 1), dt.date(1999, 2, 1)), (dt.date(2021, 3, 1), dt.date(2022, 8, 15))]
    for got in [addresses.distinct_locations(spark, path, ranges).collect(), addresses.distinct_locations(spark, path).collect()]:
        for r in got:
            exact = len({place for day, place in known if r.first_day <= day <= r.last_day})
            assert abs(r.distinct_locations - exact) <= (0.05 * exact if exact >= 1000 else max(10, 0.1 * exact))
    months = {(d.year, d.month) for d, _ in known}
    assert {(r.last_day.year, r.last_day.month) for r in got} == months


def _cost(counts, cuts):
    total = 2 * np.log(len(counts)) * (len(cuts) - 1)
    for a, b in cuts:
        n = counts[a:b].sum()
        total -= 2 * n * np.log(n / (b - a)) if n else 0
    return total


@pytest.mark.parametrize("seed", range(6))
def test_level_shifts_are_the_best_cutting(seed):
    rng = np.random.default_rng(seed)
    counts = rng.poisson(np.repeat(rng.choice([0, 2, 9, 30], 3), [4, 3, 5]))
    n = len(counts)
    every = [list(zip((0, *inner), (*inner, n))) for k in range(n) for inner in itertools.combinations(range(1, n), k)]
    assert np.isclose(_cost(counts, trends.level_shifts(counts)), min(_cost(counts, cuts) for cuts in every))


def test_stretches_cover_every_area(spark, sf_mid):
    rows = queries.area_weekly_change_points(spark, sf_mid).toPandas()
    assert rows["area_code"].nunique() == 21 and (rows.groupby("area_code")["weeks"].sum() == 312).all()
    assert all(d.weekday() == 0 for d in rows["first_week"])
