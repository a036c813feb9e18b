"""The master table: one clean row per report number for analysts.

Rows of one report number can differ (re-sent or corrected reports), so each
column takes its smallest value on its own.  That makes the table a plain
aggregate with map-side combine, the same for any order or repetition of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import normalise_location
from blotter.operators.joins import join_dimension
from blotter.operators.tokens import distinct_nonempty_tokens
from blotter.plans.status import apply_status_updates
from blotter.sources.reports import load_incidents

SEXES = ["F", "M", "X", "H"]


def _mo_codes(reports: DataFrame) -> DataFrame:
    """Per report number, the sorted set of MO codes over all its rows."""
    codes = reports.select("dr_no", F.explode(distinct_nonempty_tokens("mocodes")).alias("code"))
    return codes.groupBy("dr_no").agg(F.array_sort(F.collect_set("code")).alias("mo_codes"))


def report_master(reports: DataFrame, updates: DataFrame, areas: DataFrame, crimes: DataFrame,
                  premises: DataFrame, weapons: DataFrame) -> DataFrame:
    """One row per report number: dates, place, victim, codes with their listed
    descriptions (null if unlisted), MO codes and the current status."""
    sex = F.upper(F.trim("vict_sex"))
    rows = load_incidents(reports, "dr_no", "area", "crm_cd", "premis_cd", "weapon_used_cd", "location", "vict_sex").select(
        "dr_no", "reported_date", "occurred_date", "hour", "area", "crm_cd", "premis_cd", "weapon_used_cd",
        normalise_location("location").alias("location"), "victim_age",
        F.when(sex.isin(SEXES), sex).alias("victim_sex"))
    table = rows.groupBy("dr_no").agg(*(F.min(c).alias(c) for c in rows.columns if c != "dr_no"))
    table = table.join(_mo_codes(reports), "dr_no", "left").join(apply_status_updates(reports, updates), "dr_no")
    for listed, code, text, name in (
        (areas, "area", "area_name", "area_name"),
        (crimes, "crm_cd", "crm_cd_desc", "crime_desc"),
        (premises, "premis_cd", "premis_desc", "premise_desc"),
        (weapons, "weapon_used_cd", "weapon_desc", "weapon_desc"),
    ):
        table = join_dimension(table, listed.select(code, F.col(text).alias(name)), code)
    return table.select(
        "dr_no", "reported_date", "occurred_date", "hour", "area", "area_name", "crm_cd", "crime_desc",
        "premis_cd", "premise_desc", "weapon_used_cd", "weapon_desc", "location", "victim_age", "victim_sex",
        F.coalesce("mo_codes", F.array().cast("array<string>")).alias("mo_codes"), "status", "status_updated_at")
