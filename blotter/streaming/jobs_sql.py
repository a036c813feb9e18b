"""Reference queries (DuckDB) for the final tables of the streaming jobs."""

STREAM_CURRENT_STATUS = """
SELECT dr_no, update_id, status, status_desc, CAST(updated_at AS TIMESTAMP) AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY updated_at DESC, update_id DESC) AS rn
  FROM status_updates)
WHERE rn = 1
"""

STREAM_STATUS_CHANGE_COUNTS = """
SELECT CAST(date_trunc('hour', updated_at) AS TIMESTAMP) AS window_start, status, count(DISTINCT update_id) AS n
FROM status_updates
WHERE epoch(received_at) - epoch(updated_at) <= 604800
GROUP BY 1, 2
"""

STREAM_AREA_DAILY_COUNTS = r"""
SELECT area AS area_code, d AS reported_date, count(*) AS n FROM (
  SELECT area, CASE WHEN regexp_full_match(split_part(date_rptd, ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(split_part(date_rptd, ' ', 1), '%m/%d/%Y') AS DATE) END AS d
  FROM incident_reports)
WHERE d IS NOT NULL GROUP BY 1, 2
"""

STREAM_MO_CODE_COUNTS = """
SELECT mo_code, count(*) AS n
FROM (SELECT unnest(string_split(mocodes, ' ')) AS mo_code FROM incident_reports
      WHERE mocodes IS NOT NULL)
GROUP BY mo_code
"""

_KEPT = "SELECT DISTINCT update_id, dr_no, status, updated_at FROM status_updates WHERE epoch(received_at) - epoch(updated_at) <= 604800"

STREAM_QUIET_CASES = f"""
WITH kept AS ({_KEPT}),
followed AS (SELECT *, lead(updated_at) OVER (PARTITION BY dr_no ORDER BY updated_at, update_id) AS next FROM kept)
SELECT update_id, dr_no, CAST(updated_at AS TIMESTAMP) AS quiet_since
FROM followed, (SELECT max(updated_at) AS latest FROM kept)
WHERE status = 'IC' AND epoch(latest) - epoch(updated_at) > 7776000 AND (next IS NULL OR epoch(next) - epoch(updated_at) > 7776000)
"""

STREAM_STATUS_CHANGE_BURSTS = f"""
WITH kept AS ({_KEPT}),
marked AS (SELECT *, CAST(epoch(updated_at) - epoch(lag(updated_at) OVER (PARTITION BY dr_no ORDER BY updated_at)) > 604800 AS INTEGER) AS new FROM kept),
runs AS (SELECT *, coalesce(sum(new) OVER (PARTITION BY dr_no ORDER BY updated_at), 0) AS run FROM marked)
SELECT dr_no, CAST(min(updated_at) AS TIMESTAMP) AS burst_start, CAST(max(updated_at) AS TIMESTAMP) AS burst_end, count(*) AS changes
FROM runs GROUP BY dr_no, run HAVING count(*) > 1
"""
