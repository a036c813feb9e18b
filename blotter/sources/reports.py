"""The canonical typed incident table every report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import (
    hour_of,
    signed_int_or_null,
    time_hhmm,
    us_date,
)
from blotter.tables import read_reports

CANONICAL_COLUMNS = [
    "incident_id", "reported_date", "occurred_date", "time_hhmm", "hour",
    "area_code", "area_name", "crime_desc", "mo_codes", "victim_age",
    "victim_sex", "weapon_code", "weapon_desc",
]


def canonical_columns(dr_no, date_rptd, date_occ, time_occ, area, area_name,
                      crm_cd_desc, mocodes, vict_age, vict_sex, weapon_used_cd,
                      weapon_desc) -> list:
    """Canonical columns from the raw export fields (all text but ``dr_no``).

    Dates: text before the first space read as ``M/d/yyyy``, null when
    missing or impossible.  ``time_hhmm``: digits as an int, 0 when missing,
    null otherwise.  ``victim_age``: optionally signed digits, else null.
    Texts are copied unchanged: no trimming, case kept.
    """
    hhmm = time_hhmm(time_occ)
    return [
        dr_no.cast("long").alias("incident_id"),
        us_date(date_rptd).alias("reported_date"),
        us_date(date_occ).alias("occurred_date"),
        hhmm.alias("time_hhmm"),
        hour_of(hhmm).alias("hour"),
        area.alias("area_code"),
        area_name.alias("area_name"),
        crm_cd_desc.alias("crime_desc"),
        mocodes.alias("mo_codes"),
        signed_int_or_null(vict_age).alias("victim_age"),
        vict_sex.alias("victim_sex"),
        weapon_used_cd.alias("weapon_code"),
        weapon_desc.alias("weapon_desc"),
    ]


def load_incidents(reports: DataFrame, *keep: str) -> DataFrame:
    """Canonical incident table from raw report rows, one row per input row.

    ``keep`` names extra raw columns to carry along (for reports that also
    need, say, ``crm_cd`` or ``premis_cd``); Catalyst prunes whatever a
    caller does not use, so the scan reads only the needed columns.
    """
    c = F.col
    cols = canonical_columns(
        c("dr_no"), c("date_rptd"), c("date_occ"), c("time_occ"), c("area"),
        c("area_name"), c("crm_cd_desc"), c("mocodes"), c("vict_age"),
        c("vict_sex"), c("weapon_used_cd"), c("weapon_desc"),
    )
    return reports.select(*cols, *[c(k) for k in keep])


def read_incidents(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """``load_incidents`` over the stored ``incident_reports`` table."""
    return load_incidents(read_reports(spark, data_dir), *keep)
