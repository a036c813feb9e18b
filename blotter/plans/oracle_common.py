"""DuckDB SQL shared by the reference queries that test the reports.

``INCIDENTS_CTE`` states the canonical incident table in DuckDB's dialect,
over a view named ``incident_reports``; each reference query starts with it.
"""



def canonical_select(dr_no: str = "dr_no", date_rptd: str = "date_rptd",
                     date_occ: str = "date_occ", time_occ: str = "time_occ",
                     area: str = "area", area_name: str = "area_name",
                     crm_cd_desc: str = "crm_cd_desc", mocodes: str = "mocodes",
                     vict_age: str = "vict_age", vict_sex: str = "vict_sex",
                     weapon_used_cd: str = "weapon_used_cd", weapon_desc: str = "weapon_desc") -> str:
    """DuckDB select list of the canonical incident columns over raw text
    columns with the given names (``dr_no`` already a bigint)."""
    def date(c: str) -> str:
        head = f"split_part({c}, ' ', 1)"
        return (f"CASE WHEN regexp_full_match({head}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
                f"THEN CAST(try_strptime({head}, '%m/%d/%Y') AS DATE) END")
    hhmm = (f"CASE WHEN {time_occ} IS NULL THEN 0 "
            f"WHEN regexp_full_match({time_occ}, '[0-9]+') THEN TRY_CAST({time_occ} AS INTEGER) END")
    return f"""{dr_no} AS incident_id,
    {date(date_rptd)} AS reported_date,
    {date(date_occ)} AS occurred_date,
    {hhmm} AS time_hhmm,
    CAST(({hhmm}) // 100 AS INTEGER) AS hour,
    {area} AS area_code,
    {area_name} AS area_name,
    {crm_cd_desc} AS crime_desc,
    {mocodes} AS mo_codes,
    CASE WHEN regexp_full_match({vict_age}, '-?[0-9]+') THEN TRY_CAST({vict_age} AS INTEGER) END AS victim_age,
    {vict_sex} AS victim_sex,
    {weapon_used_cd} AS weapon_code,
    {weapon_desc} AS weapon_desc"""


INCIDENTS_CTE = f"""
WITH incidents AS (
  SELECT
    {canonical_select()},
    crm_cd, premis_cd, part_1_2, location, lat, lon, status
  FROM incident_reports
)
"""
