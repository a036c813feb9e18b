"""DuckDB reference SQL for the stored monthly counts."""

from blotter.plans.oracle_common import INCIDENTS_CTE
from blotter.sources.export_sql import INGEST_EXPORT_LINES

MONTHLY_COUNTS_REFRESH = INCIDENTS_CTE + f""",
earlier AS (
  SELECT DISTINCT ON (incident_id) incident_id, area_code, occurred_date
  FROM incidents WHERE area_code IS NOT NULL AND occurred_date IS NOT NULL
  ORDER BY incident_id, area_code, occurred_date),
export AS (
  SELECT DISTINCT ON (incident_id) incident_id, area_code, occurred_date
  FROM ({INGEST_EXPORT_LINES}) WHERE incident_id IS NOT NULL
  ORDER BY incident_id, file_name DESC, line_no DESC),
later AS (
  SELECT * FROM export
  UNION ALL SELECT * FROM earlier WHERE incident_id NOT IN (SELECT incident_id FROM export)),
places AS (
  SELECT incident_id, area_code, strftime(occurred_date, '%Y-%m') AS year_month, max(b) AS b, max(a) AS a
  FROM (SELECT *, 1 AS b, 0 AS a FROM earlier UNION ALL SELECT *, 0, 1 FROM later)
  WHERE area_code IS NOT NULL AND occurred_date IS NOT NULL
  GROUP BY ALL)
SELECT area_code, year_month, CAST(sum(b) AS BIGINT) AS n_before, count(*) FILTER (a > b) AS added,
       count(*) FILTER (b > a) AS removed, CAST(sum(a) AS BIGINT) AS n
FROM places GROUP BY ALL
"""
