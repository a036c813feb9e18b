"""Rankings of areas, weapons and weapon codes.

Areas and weapon counts read the raw report columns: every row counts,
and an unarmed row joins one null group that competes for a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counting import count_by, rank_within, top_k


def rank_areas(reports: DataFrame, k: int = 10, ascending: bool = True) -> DataFrame:
    """The ``k`` area codes with the fewest (or most) rows, ties by code."""
    counts = count_by(reports.select(F.col("area").alias("area_code")), "area_code")
    return top_k(counts, "area_code", k, ascending=ascending)


def weapon_desc_counts(reports: DataFrame, k: int = 11) -> DataFrame:
    """The ``k`` largest weapon description groups, nulls as one group."""
    return top_k(count_by(reports, "weapon_desc"), "weapon_desc", k)


def weapon_code_counts(reports: DataFrame, k: int = 11) -> DataFrame:
    """The ``k`` largest weapon code groups, nulls as one group."""
    counts = count_by(reports.select(F.col("weapon_used_cd").alias("weapon_code")), "weapon_code")
    return top_k(counts, "weapon_code", k)


def top_weapons_by_premise(reports: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent weapons (exact text) at each premise code."""
    counts = count_by(reports.where(F.col("weapon_desc").isNotNull()), "premis_cd", "weapon_desc")
    ranked = rank_within(counts, "premis_cd",
                         [F.col("n").desc(), F.col("weapon_desc").asc()], k)
    return ranked.select("premis_cd", F.col("rank").cast("int"), "weapon_desc", "n")


def top_crimes_per_area(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent crime descriptions within each area."""
    counts = count_by(incidents.where(F.col("crime_desc").isNotNull()), "area_code", "crime_desc")
    ranked = rank_within(counts, "area_code",
                         [F.col("n").desc(), F.col("crime_desc").asc()], k)
    return ranked.select("area_code", F.col("rank").cast("int"), "crime_desc", "n")
