"""Reference queries (DuckDB) for the area and weapon rankings."""

from blotter.plans.oracle_common import INCIDENTS_CTE

SAFEST_AREAS = """
SELECT area AS area_code, count(*) AS n FROM incident_reports
GROUP BY area ORDER BY n, area NULLS LAST LIMIT 10
"""

BUSIEST_AREAS = """
SELECT area AS area_code, count(*) AS n FROM incident_reports
GROUP BY area ORDER BY n DESC, area NULLS LAST LIMIT 10
"""

WEAPON_DESC_COUNTS = """
SELECT weapon_desc, count(*) AS n FROM incident_reports
GROUP BY weapon_desc ORDER BY n DESC, weapon_desc NULLS LAST LIMIT 11
"""

WEAPON_CODE_COUNTS = """
SELECT weapon_used_cd AS weapon_code, count(*) AS n FROM incident_reports
GROUP BY weapon_used_cd ORDER BY n DESC, weapon_used_cd NULLS LAST LIMIT 11
"""

TOP_WEAPONS_BY_PREMISE = """
SELECT premis_cd, CAST(rnk AS INTEGER) AS rank, weapon_desc, n FROM (
  SELECT premis_cd, weapon_desc, n,
         row_number() OVER (PARTITION BY premis_cd ORDER BY n DESC, weapon_desc) AS rnk
  FROM (SELECT premis_cd, weapon_desc, count(*) AS n FROM incident_reports
        WHERE weapon_desc IS NOT NULL GROUP BY premis_cd, weapon_desc))
WHERE rnk <= 3
"""

TOP_CRIMES_PER_AREA = INCIDENTS_CTE + """
SELECT area_code, CAST(rnk AS INTEGER) AS rank, crime_desc, n FROM (
  SELECT area_code, crime_desc, n,
         row_number() OVER (PARTITION BY area_code ORDER BY n DESC, crime_desc) AS rnk
  FROM (SELECT area_code, crime_desc, count(*) AS n FROM incidents
        WHERE crime_desc IS NOT NULL GROUP BY area_code, crime_desc))
WHERE rnk <= 3
"""
