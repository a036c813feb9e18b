"""Reference query (DuckDB) for the master table."""

from blotter.plans.oracle_common import canonical_select
from blotter.plans.places_sql import _NORM
from blotter.plans.status_sql import APPLY_STATUS_UPDATES

REPORT_MASTER = f"""
WITH incidents AS (
  SELECT {canonical_select()}, dr_no, area, crm_cd, premis_cd, weapon_used_cd, {_NORM} AS place,
         upper(trim(vict_sex)) AS sex
  FROM incident_reports),
one AS (
  SELECT dr_no, min(reported_date) AS reported_date, min(occurred_date) AS occurred_date, min(hour) AS hour,
         min(area) AS area, min(crm_cd) AS crm_cd, min(premis_cd) AS premis_cd, min(weapon_used_cd) AS weapon_used_cd,
         min(place) AS location, min(victim_age) AS victim_age,
         min(sex) FILTER (WHERE sex IN ('F', 'M', 'X', 'H')) AS victim_sex
  FROM incidents GROUP BY dr_no),
codes AS (
  SELECT dr_no, list_sort(list(DISTINCT code)) AS mo_codes
  FROM (SELECT dr_no, unnest(string_split(mocodes, ' ')) AS code FROM incident_reports)
  WHERE code <> '' GROUP BY dr_no),
current_status AS ({APPLY_STATUS_UPDATES})
SELECT dr_no, reported_date, occurred_date, hour, area, a.area_name, crm_cd, c.crm_cd_desc,
       premis_cd, p.premis_desc, weapon_used_cd, w.weapon_desc, location, victim_age, victim_sex,
       coalesce(mo_codes, []) AS mo_codes, status, status_updated_at
FROM one JOIN current_status USING (dr_no) LEFT JOIN codes USING (dr_no)
LEFT JOIN police_areas a USING (area) LEFT JOIN crime_types c USING (crm_cd)
LEFT JOIN premises p USING (premis_cd) LEFT JOIN weapon_types w USING (weapon_used_cd)
"""
