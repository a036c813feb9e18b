"""Reference queries (DuckDB) for the export-line parsing and the
programs that read raw lines."""

from blotter.plans.oracle_common import canonical_select

_COLUMNS = [
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name",
    "rpt_dist_no", "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age",
    "vict_sex", "vict_descent", "premis_cd", "premis_desc", "weapon_used_cd",
    "weapon_desc", "status", "status_desc", "crm_cd_1", "crm_cd_2", "crm_cd_3",
    "crm_cd_4", "location", "cross_street", "lat", "lon",
]

PARSED_LINES_CTE = r"""
WITH parsed AS (
  SELECT file_name, line_no,
         list_transform(
           regexp_extract_all(',' || regexp_replace(value, '\r$', ''),
                              ',("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^,]*)', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"')
                            THEN replace(regexp_replace(substr(f, 2), '"$', ''), '""', '"')
                            ELSE f END, '')) AS fields
  FROM incident_lines),
strings AS (
  SELECT file_name, line_no, """ + ",\n         ".join(
    f"fields[{i + 1}] AS {c}" for i, c in enumerate(_COLUMNS)) + """
  FROM parsed
  WHERE len(fields) = 28 AND coalesce(regexp_full_match(fields[1], '[0-9]+'), false))
"""

CSV_SCAN_STRINGS = PARSED_LINES_CTE + """
SELECT * FROM strings
"""

INGEST_EXPORT_LINES = PARSED_LINES_CTE + f"""
SELECT file_name, line_no, {canonical_select(dr_no="TRY_CAST(dr_no AS BIGINT)")}
FROM strings
"""

MO_CODE_JOB = PARSED_LINES_CTE + """
SELECT mo_code, count(*) AS n
FROM (SELECT unnest(string_split(mocodes, ' ')) AS mo_code FROM strings WHERE mocodes IS NOT NULL)
GROUP BY mo_code
"""

_RAW = r"""
WITH raw AS (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM incident_lines)
"""

SAFEST_AREAS_JOB = _RAW + """
SELECT f[5] AS field_value, count(*) AS n FROM raw WHERE len(f) >= 5
GROUP BY 1 ORDER BY n, field_value LIMIT 11
"""

WEAPON_TRENDS_JOB = _RAW + """
SELECT * FROM (SELECT 'code' AS list, f[17] AS field_value, count(*) AS n FROM raw WHERE len(f) >= 17
               GROUP BY 2 ORDER BY n DESC, field_value LIMIT 11)
UNION ALL
SELECT * FROM (SELECT 'desc' AS list, f[18] AS field_value, count(*) AS n FROM raw WHERE len(f) >= 18
               GROUP BY 2 ORDER BY n DESC, field_value LIMIT 11)
"""

VICTIM_DEMOGRAPHICS_JOB = PARSED_LINES_CTE + f"""
, incidents AS (SELECT {canonical_select(dr_no="TRY_CAST(dr_no AS BIGINT)")} FROM strings)
SELECT count(*) AS total,
       count(*) FILTER (WHERE victim_sex = 'F') AS females,
       count(*) FILTER (WHERE victim_sex = 'M') AS males,
       CAST(sum(victim_age) FILTER (WHERE victim_sex = 'F')
            // nullif(count(victim_age) FILTER (WHERE victim_sex = 'F'), 0) AS BIGINT) AS mean_age_female,
       CAST(sum(victim_age) FILTER (WHERE victim_sex = 'M')
            // nullif(count(victim_age) FILTER (WHERE victim_sex = 'M'), 0) AS BIGINT) AS mean_age_male,
       CAST(sum(victim_age) // nullif(count(*) FILTER (WHERE victim_sex IN ('F', 'M')), 0) AS BIGINT)
         AS mean_age_as_written,
       CAST(100 * count(*) FILTER (WHERE victim_sex IN ('F', 'M')) // nullif(count(*), 0) AS BIGINT)
         AS pct_with_victim,
       CAST(100 - 100 * count(*) FILTER (WHERE victim_sex IN ('F', 'M')) // nullif(count(*), 0) AS BIGINT)
         AS pct_without_victim
FROM incidents
"""
