"""Reference queries (DuckDB) for the case-status analyses."""

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM status_updates {where}))
  WHERE rn = 1)
"""

_STORED = """
stored AS (
  SELECT dr_no, status, status_desc FROM (
    SELECT dr_no, status, status_desc,
           row_number() OVER (PARTITION BY dr_no ORDER BY status, status_desc NULLS FIRST) AS rn
    FROM incident_reports)
  WHERE rn = 1)
"""

APPLY_STATUS_UPDATES = "WITH" + _LATEST.format(where="") + "," + _STORED + """
SELECT s.dr_no,
       CASE WHEN l.update_id IS NOT NULL THEN l.status ELSE s.status END AS status,
       CASE WHEN l.update_id IS NOT NULL THEN l.status_desc ELSE s.status_desc END AS status_desc,
       CAST(l.updated_at AS TIMESTAMP) AS status_updated_at
FROM stored s LEFT JOIN latest l ON l.dr_no = s.dr_no
"""

STATUS_HISTORY = """
WITH u AS (SELECT DISTINCT * FROM status_updates)
SELECT dr_no, update_id, status, CAST(updated_at AS TIMESTAMP) AS valid_from,
       CAST(lead(updated_at) OVER w AS TIMESTAMP) AS valid_to,
       lead(update_id) OVER w IS NULL AS is_current
FROM u WINDOW w AS (PARTITION BY dr_no ORDER BY updated_at, update_id)
"""

STATUS_TRANSITION_COUNTS = """
WITH u AS (SELECT DISTINCT * FROM status_updates),
m AS (SELECT lag(status) OVER w AS from_status, status AS to_status, lag(update_id) OVER w AS prev
      FROM u WINDOW w AS (PARTITION BY dr_no ORDER BY updated_at, update_id))
SELECT from_status, to_status, count(*) AS n FROM m WHERE prev IS NOT NULL GROUP BY 1, 2
"""

CASE_STATUS_AS_OF = "WITH" + _LATEST.format(
    where="WHERE updated_at <= TIMESTAMPTZ '2024-12-31 23:59:59+00'") + """,
seen AS (
  SELECT dr_no, min(status) AS stored FROM incident_reports GROUP BY dr_no
  HAVING bool_or(CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                      THEN CAST(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y') AS DATE) END
                 <= DATE '2024-12-31'))
SELECT s.dr_no, coalesce(l.status, s.stored) AS status, l.update_id IS NOT NULL AS from_update
FROM seen s LEFT JOIN latest l ON l.dr_no = s.dr_no
"""

ARREST_RATE_BY_AREA = "WITH" + _LATEST.format(where="") + "," + _STORED + """,
per AS (
  SELECT dr_no, min(area) AS area_code,
         min(CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') AS DATE) END) AS first_occ
  FROM incident_reports GROUP BY dr_no)
SELECT p.area_code, CAST(year(p.first_occ) AS INTEGER) AS year, count(*) AS reports,
       count(*) FILTER (WHERE coalesce(l.status, s.status) IN ('AA', 'JA')) AS arrests,
       CAST(count(*) FILTER (WHERE coalesce(l.status, s.status) IN ('AA', 'JA')) AS DOUBLE) / count(*)
         AS arrest_rate
FROM per p JOIN stored s ON s.dr_no = p.dr_no LEFT JOIN latest l ON l.dr_no = p.dr_no
WHERE p.first_occ IS NOT NULL GROUP BY 1, 2
"""
