"""Leads for open cases against every pair of made-up cases."""

import random

from pyspark.sql import functions as F

from blotter.plans import leads

UPDATES = "update_id long, dr_no long, status string, status_desc string, updated_at timestamp, received_at timestamp"


def _expected(cases, similarity, min_codes):
    sets = [(i, crime, status, set(codes.split())) for i, crime, status, codes in cases]
    found = {}
    for i, crime, status, codes in sets:
        ranked = []
        for j, other_crime, other_status, other in sets:
            if status == "IC" and other_status == "AA" and crime == other_crime and min(len(codes), len(other)) >= min_codes:
                shared = len(codes & other)
                if shared / len(codes | other) >= similarity:
                    ranked.append((-shared / len(codes | other), -shared, j))
        if ranked:
            s, n, j = min(ranked)
            found[i] = (j, -n, -s)
    return found


def test_leads_equal_a_search_of_all_pairs(spark):
    rng = random.Random(1)
    codes = [f"{i:04}" for i in range(14)]
    cases = [(i, rng.choice("AB"), rng.choice(["IC", "AA"]), " ".join(rng.sample(codes, rng.randrange(2, 12)))) for i in range(500)]
    reports = spark.createDataFrame(cases, "dr_no long, crm_cd string, status string, mocodes string")
    for similarity, min_codes in ((0.5, 4), (0.7, 2), (0.8, 5)):
        got = leads.mo_leads_for_open_cases(reports, spark.createDataFrame([], UPDATES), similarity, min_codes).collect()
        assert {r.dr_no: (r.lead_dr_no, r.shared, r.similarity) for r in got} == _expected(cases, similarity, min_codes)


def test_sets_that_share_too_few_codes_never_meet(spark):
    # Two rare codes in common, where similar sets of this size share three.
    sets = spark.createDataFrame([(i, [0, 1, 2 + 2 * i, 3 + 2 * i]) for i in range(300)], "id long, ordered array<long>")
    filed = leads._filed(sets, 0.5, 4, 3)
    assert filed.count() == 4 * 300 and filed.groupBy("key").count().where(F.col("count") > 1).count() == 0
