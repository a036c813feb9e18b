"""Victim demographics: counts, truncated mean ages, victim share and the
busiest report dates.

Sex matches are exact: ``F`` and ``M`` only, case-sensitive, untrimmed.
Means and percentages are integer quotients truncated toward zero, and
null when their divisor is 0.  Each result is one aggregate over one scan;
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import is_sex, truncated_div, truncated_pct
from blotter.operators.counting import count_by, top_k


def victim_counts(incidents: DataFrame) -> DataFrame:
    """Rows, and rows with a female and with a male victim."""
    sex = F.col("victim_sex")
    return incidents.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_sex(sex, "F")).alias("females"),
        F.count_if(is_sex(sex, "M")).alias("males"),
    )


def mean_victim_age(incidents: DataFrame) -> DataFrame:
    """Overall truncated mean age.

    ``mean_age`` averages the non-null ages of F and M rows.
    ``mean_age_as_written`` is the compatibility formula: the sum of all
    non-null ages divided by the number of F and M rows.
    """
    fm = is_sex("victim_sex", "F", "M")
    age = F.col("victim_age").cast("long")
    return incidents.agg(
        truncated_div(F.sum(F.when(fm, age)), F.count(F.when(fm, age))).alias("mean_age"),
        truncated_div(F.sum(age), F.count_if(fm)).alias("mean_age_as_written"),
    )


def mean_victim_age_by_sex(incidents: DataFrame) -> DataFrame:
    """Truncated mean age of F and of M victims with a known age."""
    rows = incidents.where(is_sex("victim_sex", "F", "M") & F.col("victim_age").isNotNull())
    age = F.col("victim_age").cast("long")
    return (rows.groupBy("victim_sex")
            .agg(truncated_div(F.sum(age), F.count(age)).alias("mean_age"))
            .orderBy("victim_sex"))


def victim_share(incidents: DataFrame) -> DataFrame:
    """Truncated percentage of rows with an F or M victim, and the rest."""
    pct = truncated_pct(F.count_if(is_sex("victim_sex", "F", "M")), F.count(F.lit(1)))
    return (incidents.agg(pct.alias("pct_with_victim"))
            .withColumn("pct_without_victim", F.lit(100) - F.col("pct_with_victim")))


def busiest_report_dates(incidents: DataFrame, k: int = 10, armed_only: bool = False) -> DataFrame:
    """The ``k`` report dates with the most rows, ties by earlier date.

    Counts every row (unarmed included) unless ``armed_only``, which keeps
    rows that record a weapon code.
    """
    rows = incidents.where(F.col("reported_date").isNotNull())
    if armed_only:
        rows = rows.where(F.col("weapon_code").isNotNull())
    return top_k(count_by(rows, "reported_date"), "reported_date", k)


def demographics_summary(incidents: DataFrame) -> DataFrame:
    """Counts, mean ages and victim share in one row, from one aggregate."""
    sex = F.col("victim_sex")
    f, m = is_sex(sex, "F"), is_sex(sex, "M")
    fm = f | m
    age = F.col("victim_age").cast("long")
    total = F.count(F.lit(1))
    pct = truncated_pct(F.count_if(fm), total)
    return incidents.agg(
        total.alias("total"),
        F.count_if(f).alias("females"),
        F.count_if(m).alias("males"),
        truncated_div(F.sum(F.when(f, age)), F.count(F.when(f, age))).alias("mean_age_female"),
        truncated_div(F.sum(F.when(m, age)), F.count(F.when(m, age))).alias("mean_age_male"),
        truncated_div(F.sum(age), F.count_if(fm)).alias("mean_age_as_written"),
        pct.alias("pct_with_victim"),
        (F.lit(100) - pct).alias("pct_without_victim"),
    )
