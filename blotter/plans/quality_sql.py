"""Reference queries (DuckDB) for the data-quality checks."""

_DATE_OK = "regexp_full_match(split_part({c}, ' ', 1), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') " \
           "AND try_strptime(split_part({c}, ' ', 1), '%m/%d/%Y') IS NOT NULL"


def _date(c: str) -> str:
    return (f"CASE WHEN {_DATE_OK.format(c=c)} "
            f"THEN CAST(try_strptime(split_part({c}, ' ', 1), '%m/%d/%Y') AS DATE) END")


VALIDATE_INCIDENTS = f"""
WITH r AS (
  SELECT *, {_date('date_occ')} AS occ, {_date('date_rptd')} AS rptd
  FROM incident_reports)
SELECT dr_no, 'bad_occurred_date' AS rule, date_occ AS value FROM r WHERE occ IS NULL
UNION ALL SELECT dr_no, 'bad_reported_date', date_rptd FROM r WHERE rptd IS NULL
UNION ALL SELECT dr_no, 'reported_before_occurred', date_rptd FROM r WHERE rptd < occ
UNION ALL SELECT dr_no, 'bad_time', time_occ FROM r
  WHERE NOT coalesce(regexp_full_match(time_occ, '([01][0-9]|2[0-3])[0-5][0-9]'), false)
UNION ALL SELECT dr_no, 'bad_age', vict_age FROM r
  WHERE NOT coalesce(regexp_full_match(vict_age, '[0-9]+') AND TRY_CAST(vict_age AS INTEGER) <= 120, false)
UNION ALL SELECT dr_no, 'bad_sex', vict_sex FROM r
  WHERE vict_sex IS NOT NULL AND vict_sex NOT IN ('F', 'M', 'X', 'H')
UNION ALL SELECT dr_no, 'unknown_area', area FROM r
  WHERE area IS NULL OR area NOT IN (SELECT area FROM police_areas)
UNION ALL SELECT dr_no, 'unknown_crime', crm_cd FROM r
  WHERE crm_cd IS NULL OR crm_cd NOT IN (SELECT crm_cd FROM crime_types)
UNION ALL SELECT dr_no, 'bad_mo_codes', mocodes FROM r
  WHERE mocodes IS NOT NULL AND NOT regexp_full_match(mocodes, '[0-9]{{4}}( [0-9]{{4}})*')
UNION ALL SELECT dr_no, 'weapon_without_desc', weapon_used_cd FROM r
  WHERE weapon_used_cd IS NOT NULL AND weapon_desc IS NULL
"""

_OTHERS = ["date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no", "part_1_2",
           "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent", "premis_cd",
           "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc", "crm_cd_1",
           "crm_cd_2", "crm_cd_3", "crm_cd_4", "location", "cross_street", "lat", "lon"]

CONFLICTING_REPORTS = """
SELECT dr_no, count(*) AS copies, count(DISTINCT ({cols})) AS versions,
       list_filter([{flags}], lambda x: x IS NOT NULL) AS differing
FROM incident_reports GROUP BY dr_no HAVING count(*) > 1
""".format(
    cols=", ".join(_OTHERS),
    flags=", ".join(
        f"CASE WHEN count(DISTINCT {c}) + CAST(count(*) > count({c}) AS INTEGER) > 1 THEN '{c}' END"
        for c in sorted(_OTHERS)),
)

DESCRIPTION_CONFLICTS = """
SELECT 'area' AS kind, r.area AS code, r.area_name AS seen_desc, p.area_name AS expected_desc, count(*) AS n
FROM incident_reports r JOIN police_areas p ON p.area = r.area
WHERE r.area_name IS DISTINCT FROM p.area_name GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'crime', r.crm_cd, r.crm_cd_desc, c.crm_cd_desc, count(*)
FROM incident_reports r JOIN crime_types c ON c.crm_cd = r.crm_cd
WHERE r.crm_cd_desc IS DISTINCT FROM c.crm_cd_desc GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'weapon', r.weapon_used_cd, r.weapon_desc, w.weapon_desc, count(*)
FROM incident_reports r JOIN weapon_types w ON w.weapon_used_cd = r.weapon_used_cd
WHERE r.weapon_desc IS DISTINCT FROM w.weapon_desc GROUP BY 1, 2, 3, 4
"""

UNKNOWN_CODE_REFERENCES = """
SELECT 'area' AS kind, area AS code, count(*) AS n FROM incident_reports
WHERE area IS NOT NULL AND area NOT IN (SELECT area FROM police_areas) GROUP BY 1, 2
UNION ALL SELECT 'crm_cd', crm_cd, count(*) FROM incident_reports
WHERE crm_cd IS NOT NULL AND crm_cd NOT IN (SELECT crm_cd FROM crime_types) GROUP BY 1, 2
UNION ALL SELECT 'weapon_used_cd', weapon_used_cd, count(*) FROM incident_reports
WHERE weapon_used_cd IS NOT NULL AND weapon_used_cd NOT IN (SELECT weapon_used_cd FROM weapon_types)
GROUP BY 1, 2
UNION ALL SELECT 'premis_cd', premis_cd, count(*) FROM incident_reports
WHERE premis_cd IS NOT NULL AND premis_cd NOT IN (SELECT premis_cd FROM premises) GROUP BY 1, 2
UNION ALL SELECT 'mocodes', code, count(*) FROM (
  SELECT unnest(string_split(mocodes, ' ')) AS code FROM incident_reports WHERE mocodes IS NOT NULL)
WHERE code <> '' AND code NOT IN (SELECT mo_code FROM mo_dictionary) GROUP BY 1, 2
"""

CRIME_CODE_SLOT_COUNTS = """
WITH u AS (
  SELECT 1 AS slot, crm_cd_1 AS crm_cd FROM incident_reports WHERE crm_cd_1 IS NOT NULL
  UNION ALL SELECT 2, crm_cd_2 FROM incident_reports WHERE crm_cd_2 IS NOT NULL
  UNION ALL SELECT 3, crm_cd_3 FROM incident_reports WHERE crm_cd_3 IS NOT NULL
  UNION ALL SELECT 4, crm_cd_4 FROM incident_reports WHERE crm_cd_4 IS NOT NULL)
SELECT CAST(slot AS INTEGER) AS slot, crm_cd,
       crm_cd IN (SELECT crm_cd FROM crime_types) AS listed, count(*) AS n
FROM u GROUP BY slot, crm_cd
"""
