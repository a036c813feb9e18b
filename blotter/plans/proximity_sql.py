"""Reference queries (DuckDB) for crimes close to each other: all pairs compared."""

from blotter.plans.oracle_common import INCIDENTS_CTE

_LOCATED = "isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0)"

NEAR_REPEAT_RATES = INCIDENTS_CTE + f""",
spots AS (
  SELECT DISTINCT incident_id AS dr_no, crm_cd, CAST(round(lat * 10000) AS BIGINT) AS y, CAST(round(lon * 10000) AS BIGINT) AS x, occurred_date AS d
  FROM incidents WHERE occurred_date IS NOT NULL AND {_LOCATED}),
gaps AS (
  SELECT DISTINCT a.crm_cd, a.dr_no, b.d - a.d <= 14 AS soon
  FROM spots a JOIN spots b ON a.crm_cd = b.crm_cd AND b.d BETWEEN a.d + 1 AND a.d + 28
  WHERE a.dr_no <> b.dr_no AND abs(a.y - b.y) <= 40 AND abs(a.x - b.x) <= 40),
followed AS (SELECT crm_cd, count(*) FILTER (soon) AS soon, count(*) FILTER (NOT soon) AS later FROM gaps GROUP BY 1)
SELECT crm_cd, reports, coalesce(soon, 0) AS soon, coalesce(later, 0) AS later, CASE WHEN later > 0 THEN soon / later END AS ratio
FROM (SELECT crm_cd, count(DISTINCT dr_no) AS reports FROM spots GROUP BY 1) LEFT JOIN followed USING (crm_cd)
"""

CRIME_DENSITY_CLUSTERS = f"""
WITH RECURSIVE points AS (
  SELECT dr_no, p.crm_cd AS crm_cd, CAST(round(p.lat * 10000) AS BIGINT) AS y, CAST(round(p.lon * 10000) AS BIGINT) AS x
  FROM (SELECT dr_no, min({{'crm_cd': crm_cd, 'lat': lat, 'lon': lon}}) AS p FROM incident_reports WHERE {_LOCATED} GROUP BY 1)),
pairs AS (
  SELECT a.dr_no AS a, b.dr_no AS b FROM points a JOIN points b USING (crm_cd)
  WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 2500),
core AS (SELECT a FROM pairs GROUP BY 1 HAVING count(*) >= 5),
links AS (SELECT a, b FROM pairs SEMI JOIN core USING (a) WHERE b IN (SELECT a FROM core)),
reached AS (
  SELECT a, a AS root FROM core
  UNION SELECT links.b, reached.root FROM reached JOIN links USING (a) WHERE reached.root < links.b),
cluster AS (SELECT a, min(root) AS cluster_id FROM reached GROUP BY 1),
centers AS (
  SELECT cluster_id, min(crm_cd) AS crm_cd, count(*) AS core_reports, avg(y) / 10000 AS center_lat, avg(x) / 10000 AS center_lon
  FROM cluster JOIN points ON dr_no = a GROUP BY 1)
SELECT cluster_id, crm_cd, core_reports, count(DISTINCT b) AS reports, center_lat, center_lon
FROM centers JOIN cluster USING (cluster_id) JOIN pairs USING (a) GROUP BY ALL
"""
