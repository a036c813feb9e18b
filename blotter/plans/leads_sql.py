"""Reference query (DuckDB) for leads: every open case against every solved one."""

from blotter.plans.status_sql import APPLY_STATUS_UPDATES

MO_LEADS_FOR_OPEN_CASES = f"""
WITH current_status AS ({APPLY_STATUS_UPDATES}),
codes AS (
  SELECT dr_no, list(DISTINCT code) AS codes
  FROM (SELECT dr_no, unnest(string_split(mocodes, ' ')) AS code FROM incident_reports) WHERE code <> '' GROUP BY 1),
cases AS (
  SELECT r.dr_no, crm_cd, status, codes
  FROM (SELECT dr_no, min(crm_cd) AS crm_cd FROM incident_reports GROUP BY 1) r
  JOIN current_status USING (dr_no) JOIN codes USING (dr_no) WHERE len(codes) >= 4),
compared AS (
  SELECT o.dr_no, s.dr_no AS lead_dr_no, len(list_intersect(o.codes, s.codes)) AS shared, len(o.codes) + len(s.codes) AS both_sizes
  FROM cases o JOIN cases s ON o.crm_cd = s.crm_cd AND o.status = 'IC' AND s.status IN ('AA', 'JA')),
ranked AS (
  SELECT *, shared / (both_sizes - shared) AS similarity,
         row_number() OVER (PARTITION BY dr_no ORDER BY shared / (both_sizes - shared) DESC, shared DESC, lead_dr_no) AS place
  FROM compared WHERE 2 * shared >= both_sizes - shared)
SELECT dr_no, lead_dr_no, CAST(shared AS INTEGER) AS shared, similarity FROM ranked WHERE place = 1
"""
