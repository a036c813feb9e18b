"""Data quality of the report table: rule checks, duplicate report
numbers, and codes or descriptions that disagree with the code tables.

Code tables are joined through ``join_dimension``, which broadcasts them
only after checking their size.  Per-report checks aggregate with constant
state per group (min, max, counts), so a report number repeated very many
times costs no more memory than one repeated twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import us_date
from blotter.operators.counting import count_by
from blotter.operators.joins import join_dimension
from blotter.operators.parallelism import spread
from blotter.operators.tokens import tokens
from blotter.tables import REPORT_COLUMNS

_RULE_VALUE = {
    "bad_occurred_date": "date_occ",
    "bad_reported_date": "date_rptd",
    "reported_before_occurred": "date_rptd",
    "bad_time": "time_occ",
    "bad_age": "vict_age",
    "bad_sex": "vict_sex",
    "unknown_area": "area",
    "unknown_crime": "crm_cd",
    "bad_mo_codes": "mocodes",
    "weapon_without_desc": "weapon_used_cd",
}


def _membership(reports: DataFrame, codes: DataFrame, code_col: str, flag: str) -> DataFrame:
    listed = codes.select(F.col(codes.columns[0]).alias(code_col)).distinct() \
        .withColumn(flag, F.lit(True))
    return join_dimension(reports, listed, code_col, "left")


def rule_checks(reports: DataFrame, police_areas: DataFrame, crime_types: DataFrame) -> DataFrame:
    """Each report row with ``broken``: the array of rules it breaks."""
    rows = _membership(spread(reports), police_areas, "area", "_area_ok")
    rows = _membership(rows, crime_types, "crm_cd", "_crime_ok")
    occ, rptd = us_date("date_occ"), us_date("date_rptd")
    age = F.col("vict_age")
    tests: dict[str, Column] = {
        "bad_occurred_date": occ.isNull(),
        "bad_reported_date": rptd.isNull(),
        "reported_before_occurred": F.coalesce(rptd < occ, F.lit(False)),
        "bad_time": ~F.coalesce(F.col("time_occ").rlike("^([01][0-9]|2[0-3])[0-5][0-9]$"), F.lit(False)),
        "bad_age": ~F.coalesce(age.rlike("^[0-9]+$") & (age.try_cast("int") <= 120), F.lit(False)),
        "bad_sex": F.col("vict_sex").isNotNull() & ~F.col("vict_sex").isin("F", "M", "X", "H"),
        "unknown_area": F.col("_area_ok").isNull(),
        "unknown_crime": F.col("_crime_ok").isNull(),
        "bad_mo_codes": F.col("mocodes").isNotNull() & ~F.col("mocodes").rlike("^[0-9]{4}( [0-9]{4})*$"),
        "weapon_without_desc": F.col("weapon_used_cd").isNotNull() & F.col("weapon_desc").isNull(),
    }
    broken = F.filter(
        F.array(*[F.when(t, F.struct(F.lit(rule).alias("rule"),
                                     F.col(_RULE_VALUE[rule]).alias("value")))
                  for rule, t in tests.items()]),
        lambda x: x.isNotNull())
    return rows.withColumn("broken", broken).drop("_area_ok", "_crime_ok")


def validate_incidents(reports: DataFrame, police_areas: DataFrame,
                       crime_types: DataFrame) -> DataFrame:
    """One row per (report row, broken rule) with the offending text."""
    return broken_rules(rule_checks(reports, police_areas, crime_types))


def broken_rules(checked: DataFrame) -> DataFrame:
    """One row per broken rule of the rows of ``rule_checks``."""
    return checked.select("dr_no", F.explode("broken").alias("b")).select("dr_no", "b.rule", "b.value")


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per report number: any one of its rows, whole.

    Each task first drops repeated numbers among its own rows, so it ships at
    most one row per report number.
    """
    return reports.dropDuplicates(["dr_no"])


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Report numbers with several rows: the copies, the distinct versions,
    and the columns whose values differ (null counting as a value).

    Repeated numbers are found first from the ``dr_no`` column alone; only
    their rows go on to the column-by-column comparison.  That comparison
    takes two aggregates: whole rows to their distinct versions (identical
    copies collapse map-side, and the versions of one hot report number
    spread over many tasks), then versions per report number, where every
    column check keeps constant state (min, max and counts).
    """
    others = [c for c in REPORT_COLUMNS if c != "dr_no"]
    repeated = (reports.groupBy("dr_no").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("dr_no"))
    copies = reports.join(repeated, "dr_no", "left_semi")
    versions = copies.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("versions")]
    for c in others:
        v = F.col(c)
        # More than one value: two different non-null values, or a mix of
        # null and non-null.
        differs = (F.min(v) != F.max(v)) | ((F.count(v) > 0) & (F.count(v) < F.count(F.lit(1))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"_d_{c}"))
    grouped = versions.groupBy("dr_no").agg(*aggs).where(F.col("copies") > 1)
    names = sorted(others)
    differing = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in names]),
                         lambda x: x.isNotNull())
    return grouped.select("dr_no", F.col("copies").cast("long"), "versions",
                          differing.alias("differing"))


def description_conflicts(reports: DataFrame, police_areas: DataFrame,
                          crime_types: DataFrame, weapon_types: DataFrame) -> DataFrame:
    """Rows whose description is not exactly the code table's for their code.

    One scan: each row yields its three (kind, code, description) triples,
    counted in one aggregate; the counts meet the three code tables, stacked
    into one (kind, code, expected) table, in one join.
    """
    triples = F.array(
        F.struct(F.lit("area").alias("kind"), F.col("area").alias("code"),
                 F.col("area_name").alias("seen_desc")),
        F.struct(F.lit("crime").alias("kind"), F.col("crm_cd").alias("code"),
                 F.col("crm_cd_desc").alias("seen_desc")),
        F.struct(F.lit("weapon").alias("kind"), F.col("weapon_used_cd").alias("code"),
                 F.col("weapon_desc").alias("seen_desc")),
    )
    seen = reports.select(F.explode(triples).alias("t")).select("t.kind", "t.code", "t.seen_desc")
    counts = count_by(seen.where(F.col("code").isNotNull()), "kind", "code", "seen_desc")
    listed = (police_areas.select(F.lit("area").alias("kind"), F.col("area").alias("code"),
                                  F.col("area_name").alias("expected_desc"))
              .unionByName(crime_types.select(F.lit("crime").alias("kind"), F.col("crm_cd").alias("code"),
                                              F.col("crm_cd_desc").alias("expected_desc")))
              .unionByName(weapon_types.select(F.lit("weapon").alias("kind"),
                                               F.col("weapon_used_cd").alias("code"),
                                               F.col("weapon_desc").alias("expected_desc"))))
    joined = join_dimension(counts, listed, ["kind", "code"], "inner")
    return joined.where(~F.col("seen_desc").eqNullSafe(F.col("expected_desc"))).select(
        "kind", "code", "seen_desc", "expected_desc", "n")


def unknown_code_references(reports: DataFrame, police_areas: DataFrame, crime_types: DataFrame,
                            weapon_types: DataFrame, mo_dictionary: DataFrame,
                            premises: DataFrame) -> DataFrame:
    """Codes used by reports that their code table does not list, with
    their number of uses.

    One scan: every row yields its (kind, code) uses (four code columns and
    each non-empty MO token), counted in one aggregate; the distinct codes
    then meet the stacked code tables in one anti-join.
    """
    uses = F.concat(
        F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("code"))
                  for c in ("area", "crm_cd", "weapon_used_cd", "premis_cd")]),
        F.transform(F.coalesce(F.filter(tokens("mocodes"), lambda x: x != F.lit("")),
                               F.array().cast("array<string>")),
                    lambda x: F.struct(F.lit("mocodes").alias("kind"), x.alias("code"))),
    )
    used = reports.select(F.explode(uses).alias("u")).select("u.kind", "u.code")
    counts = count_by(used.where(F.col("code").isNotNull()), "kind", "code")
    listed = None
    for kind, table, column in (("area", police_areas, "area"), ("crm_cd", crime_types, "crm_cd"),
                                ("weapon_used_cd", weapon_types, "weapon_used_cd"),
                                ("premis_cd", premises, "premis_cd"),
                                ("mocodes", mo_dictionary, "mo_code")):
        part = table.select(F.lit(kind).alias("kind"), F.col(column).alias("code"))
        listed = part if listed is None else listed.unionByName(part)
    return join_dimension(counts, listed, ["kind", "code"], "left_anti").select("kind", "code", "n")


def crime_code_slot_counts(reports: DataFrame, crime_types: DataFrame) -> DataFrame:
    """Occurrences of each crime code in each of the four code slots, and
    whether the code table lists it."""
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"crm_cd_{i}").alias("crm_cd"))
                      for i in range(1, 5)])
    used = reports.select(F.explode(slots).alias("s")).select("s.slot", "s.crm_cd") \
        .where(F.col("crm_cd").isNotNull())
    counts = count_by(used, "slot", "crm_cd")
    listed = crime_types.select("crm_cd").distinct().withColumn("listed", F.lit(True))
    joined = join_dimension(counts, listed, "crm_cd", "left")
    return joined.select(F.col("slot").cast("int"), "crm_cd",
                         F.coalesce("listed", F.lit(False)).alias("listed"), "n")
