"""Answers from one pass: approximate distinct counts (HyperLogLog++) and
quantiles (Greenwald-Khanna summaries), heavy hitters, and estimates from a
Bernoulli sample.  The sketches and the heavy-hitter counts are
per-partition summaries merged in Spark's partial/final aggregation, so
memory per task is bounded by the summary, not by the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import normalise_location
from blotter.operators.counting import count_by
from blotter.operators.tokens import tokens

QUARTILES = (0.25, 0.5, 0.75, 0.9)


def approx_distinct_locations_by_area(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised addresses per area (relative standard
    deviation ``rsd``; counts below a few thousand are near-exact)."""
    return reports.groupBy(F.col("area").alias("area_code")).agg(
        F.approx_count_distinct(normalise_location("location"), rsd).alias("distinct_locations"))


def approx_victim_age_quantiles(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentile of victim ages above
    0 per area; rank error at most 1/``accuracy`` of the area's rows."""
    q = F.percentile_approx("victim_age", list(QUARTILES), accuracy)
    out = incidents.where(F.col("victim_age") > 0).groupBy("area_code").agg(q.alias("q"))
    return out.select("area_code", *[F.col("q")[i].cast("int").alias(name)
                                     for i, name in enumerate(("p25", "p50", "p75", "p90"))])


def approx_top_mo_codes(incidents: DataFrame, support: float = 0.0075) -> DataFrame:
    """Codes holding at least ``support`` of all non-empty code tokens,
    with their counts.

    Counting runs as a hash aggregate whose map side keeps one counter per
    distinct code per task (a code vocabulary, far smaller than the
    rows), merged in the final aggregate; the total is a scalar subquery.
    The counts are exact, well within any heavy-hitter error bound, and the
    default support sits between the must-return (1%) and must-not-return
    (0.5%) fractions of the total.
    """
    toks = incidents.select(F.explode(tokens("mo_codes")).alias("mo_code")).where(
        F.col("mo_code") != "")
    counts = count_by(toks, "mo_code", name="n_est")
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.where(F.col("n_est") >= F.lit(support) * total)


def sampled_area_counts(reports: DataFrame, p: float = 0.01, seed: int | None = None) -> DataFrame:
    """Rows per area estimated from a Bernoulli sample of rows kept with
    probability ``p``: sampled rows and ``sampled / p``."""
    sample = reports.sample(withReplacement=False, fraction=p, seed=seed)
    return count_by(sample.select(F.col("area").alias("area_code")), "area_code",
                    name="sampled").withColumn("n_est", F.col("sampled") / F.lit(p))
