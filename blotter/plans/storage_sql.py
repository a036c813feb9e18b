"""Reference query (DuckDB) for what the monthly partitioned write holds."""

from blotter.plans.oracle_common import INCIDENTS_CTE

WRITE_INCIDENTS_BY_MONTH = INCIDENTS_CTE + """
SELECT strftime(occurred_date, '%Y-%m') AS year_month, count(*) AS rows,
       count(DISTINCT incident_id) AS incidents
FROM incidents GROUP BY 1
"""
