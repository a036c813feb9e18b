"""Reference queries (DuckDB) for clearance, concentration and the column profile."""

from blotter.plans.oracle_common import INCIDENTS_CTE
from blotter.tables import REPORT_COLUMNS

CLEARANCE_BY_REPORT_MONTH = INCIDENTS_CTE + """,
first_report AS (
  SELECT incident_id AS dr_no, min(reported_date) AS d FROM incidents GROUP BY 1 HAVING min(reported_date) IS NOT NULL),
arrest AS (
  SELECT dr_no, min(CAST(updated_at AS DATE)) AS a FROM status_updates WHERE status IN ('AA', 'JA') GROUP BY 1),
counts AS (
  SELECT date_trunc('month', d) AS m, count(*) AS reports,
         count(*) FILTER (a - d <= 30) AS c30, count(*) FILTER (a - d <= 90) AS c90, count(*) FILTER (a - d <= 365) AS c365
  FROM first_report LEFT JOIN arrest USING (dr_no) GROUP BY 1),
feed AS (SELECT max(CAST(updated_at AS DATE)) AS last_day FROM status_updates)
SELECT strftime(m, '%Y-%m') AS year_month, reports,
       CASE WHEN last_day(m) + 30 <= feed.last_day THEN c30 END AS cleared_30,
       CASE WHEN last_day(m) + 90 <= feed.last_day THEN c90 END AS cleared_90,
       CASE WHEN last_day(m) + 365 <= feed.last_day THEN c365 END AS cleared_365
FROM counts, feed
"""

TIME_TO_ARREST_BY_CRIME_TYPE = INCIDENTS_CTE + """,
feed AS (SELECT max(CAST(updated_at AS DATE)) AS last_day FROM status_updates),
arrest AS (SELECT dr_no, min(CAST(updated_at AS DATE)) AS a FROM status_updates WHERE status IN ('AA', 'JA') GROUP BY 1),
cases AS (
  SELECT incident_id AS dr_no, min(crm_cd) AS crm_cd, min(reported_date) AS d FROM incidents GROUP BY 1),
watched AS (
  SELECT crm_cd, a IS NOT NULL AS arrested, greatest(coalesce(a, last_day) - d, 0) AS days
  FROM cases LEFT JOIN arrest USING (dr_no), feed WHERE d <= last_day),
steps AS (SELECT crm_cd, days, count(*) AS arrests FROM watched WHERE arrested GROUP BY 1, 2),
sizes AS (
  SELECT s.crm_cd, s.days, any_value(arrests) AS arrests, count(*) AS at_risk
  FROM steps s JOIN watched w ON w.crm_cd = s.crm_cd AND w.days >= s.days GROUP BY 1, 2)
SELECT b.crm_cd, CAST(b.days AS INTEGER) AS days, any_value(b.at_risk) AS at_risk, any_value(b.arrests) AS arrests, product(1 - e.arrests / e.at_risk) AS open_share
FROM sizes b JOIN sizes e ON e.crm_cd = b.crm_cd AND e.days <= b.days GROUP BY 1, 2
"""

CRIME_CONCENTRATION_BY_YEAR = INCIDENTS_CTE + r""",
one AS (
  SELECT incident_id, year(min(occurred_date)) AS year, min(upper(trim(regexp_replace(location, '\s+', ' ', 'g')))) AS place
  FROM incidents GROUP BY 1 HAVING min(occurred_date) IS NOT NULL),
places AS (SELECT year, place, count(*) AS n FROM one GROUP BY 1, 2),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY year ORDER BY n DESC, place ROWS UNBOUNDED PRECEDING) AS held,
         row_number() OVER (PARTITION BY year ORDER BY n DESC, place) AS k, sum(n) OVER (PARTITION BY year) AS total
  FROM places)
SELECT CAST(year AS INTEGER) AS year, CAST(max(total) AS BIGINT) AS reports, count(*) AS locations,
       min(k) FILTER (4 * held >= total) AS quarter_locations, min(k) FILTER (2 * held >= total) AS half_locations,
       min(k) FILTER (2 * held >= total) / count(*) AS half_share
FROM ranked GROUP BY year
"""


def _column(name: str) -> str:
    text = name not in ("dr_no", "lat", "lon")
    padded = f"count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ')" if text else "0"
    top = f"SELECT {name} AS v, count(*) AS n FROM incident_reports WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1"
    value = f"(SELECT v FROM ({top}))" if text else "CAST(NULL AS VARCHAR)"
    return (f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls, "
            f"count(DISTINCT {name}) AS distinct_values, {padded} AS padded, {value} AS top_value, "
            f"coalesce((SELECT n FROM ({top})), 0) AS top_rows FROM incident_reports")


INCIDENT_COLUMN_PROFILE = " UNION ALL ".join(map(_column, REPORT_COLUMNS))
