"""Regression over many classes: few passes, and no knowledge of the answer."""

import numpy as np
from pyspark.sql import functions as F

from blotter.operators import softmax
from blotter.plans import models


def test_few_passes_find_calibrated_coefficients(spark, monkeypatch):
    passes = []
    improved = softmax._improved
    monkeypatch.setattr(softmax, "_improved", lambda *a: passes.append(1) or improved(*a))
    # Made-up examples: of ten, eight have the class of their first feature, two that of the second.
    draw = F.xxhash64("id")
    first, second = F.pmod(draw, F.lit(10)), F.pmod(F.shiftright(draw, 8), F.lit(6))
    examples = spark.range(0, 40_000, 1, 2).select(
        F.when(F.pmod(F.shiftright(draw, 16), F.lit(10)) < 8, first % 5).otherwise(second % 3).cast("int").alias("label"),
        F.array(first.cast("int"), (second + 10).cast("int")).alias("slots"), F.lit(0.5).cast("float").alias("amount")).persist()
    w = softmax.fit(examples, 16, 5, 1e-4, 50)
    assert len(passes) <= 10
    logits = w[:10, None] + w[None, 10:16] + 0.5 * w[-2] + w[-1]
    p = np.exp(logits - logits.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    assert (p.argmax(axis=2) == np.arange(10)[:, None] % 5).all()
    share = np.bincount([r.label for r in examples.select("label").collect()]) / 40_000
    assert np.abs(p.mean(axis=(0, 1)) - share).max() < 0.02
    examples.unpersist()


def test_crime_codes_that_nothing_foretells_are_not_foretold(spark):
    # Made-up reports whose code is drawn apart from everything else.
    code = F.when(F.xxhash64("id") % 2 == 0, "510").otherwise("624")
    reports = spark.range(6000).select(
        F.col("id").alias("dr_no"), code.alias("crm_cd"), F.lit("0344 1822").alias("mocodes"), F.lit("101").alias("premis_cd"),
        F.lit(None).cast("string").alias("weapon_used_cd"), F.lit("F").alias("vict_sex"), (F.col("id") % 21).cast("string").alias("area"),
        F.lit("30").alias("vict_age"), F.lit("1200").alias("time_occ"))
    right = models.crime_code_from_mo_classifier(reports).join(reports, "dr_no").agg(
        F.count(F.lit(1)), F.avg((F.col("predicted_crm_cd") == F.col("crm_cd")).cast("int"))).first()
    assert right[0] == 600 and right[1] < 0.6
