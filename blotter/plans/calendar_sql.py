"""Reference queries (DuckDB) for the calendar analyses."""

from blotter.plans.oracle_common import INCIDENTS_CTE

INCIDENTS_BY_WEEKDAY_HOUR = INCIDENTS_CTE + """
SELECT CAST(isodow(occurred_date) AS INTEGER) AS weekday, hour, count(*) AS n
FROM incidents WHERE occurred_date IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
"""

AREA_MONTHLY_COUNTS = INCIDENTS_CTE + """
SELECT i.area_code, i.year_month, p.area_name, i.n
FROM (SELECT area_code, strftime(occurred_date, '%Y-%m') AS year_month, count(*) AS n
      FROM incidents WHERE occurred_date IS NOT NULL GROUP BY 1, 2) i
LEFT JOIN police_areas p ON p.area = i.area_code
"""

CRIME_COUNTS_ROLLUP = INCIDENTS_CTE + """
SELECT CAST(3 - grouping(area_code) - grouping(year) - grouping(part_1_2) AS INTEGER) AS level,
       area_code, year, part_1_2, count(*) AS n
FROM (SELECT area_code, CAST(year(occurred_date) AS INTEGER) AS year, part_1_2 FROM incidents)
GROUP BY ROLLUP (area_code, year, part_1_2)
"""

CRIME_WEEKDAY_PIVOT = INCIDENTS_CTE + """
SELECT crime_desc,
       count(*) FILTER (WHERE d = 1) AS mon, count(*) FILTER (WHERE d = 2) AS tue,
       count(*) FILTER (WHERE d = 3) AS wed, count(*) FILTER (WHERE d = 4) AS thu,
       count(*) FILTER (WHERE d = 5) AS fri, count(*) FILTER (WHERE d = 6) AS sat,
       count(*) FILTER (WHERE d = 7) AS sun, count(*) AS total
FROM (SELECT crime_desc, isodow(occurred_date) AS d FROM incidents
      WHERE crime_desc IS NOT NULL AND occurred_date IS NOT NULL)
GROUP BY crime_desc
"""

VICTIM_PROFILE_CUBE = INCIDENTS_CTE + """
SELECT CAST(1 - grouping(victim_sex) AS VARCHAR) || CAST(1 - grouping(age_band) AS VARCHAR)
         || CAST(1 - grouping(part_1_2) AS VARCHAR) AS grouping,
       victim_sex, age_band, part_1_2, count(*) AS n
FROM (SELECT victim_sex, part_1_2,
             CASE WHEN victim_age < 18 THEN '<18' WHEN victim_age < 25 THEN '18-25'
                  WHEN victim_age < 40 THEN '25-40' WHEN victim_age < 60 THEN '40-60'
                  ELSE '>=60' END AS age_band
      FROM incidents WHERE victim_age > 0)
GROUP BY CUBE (victim_sex, age_band, part_1_2)
"""

_DENSE = INCIDENTS_CTE + """
, days AS (SELECT CAST(range AS DATE) AS day
           FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY)),
grid AS (SELECT DISTINCT area AS area_code FROM police_areas),
counts AS (SELECT area_code, occurred_date AS day, count(*) AS n FROM incidents
           WHERE occurred_date BETWEEN DATE '2020-01-01' AND DATE '2025-12-31' GROUP BY 1, 2),
dense AS (SELECT g.area_code, d.day, coalesce(c.n, 0) AS n
          FROM grid g CROSS JOIN days d
          LEFT JOIN counts c ON c.area_code = g.area_code AND c.day = d.day)
"""

DAILY_COUNTS_DENSE = _DENSE + """
SELECT area_code, day, CAST(n AS BIGINT) AS n FROM dense
"""

ROLLING_28DAY_AREA_COUNTS = _DENSE + """
SELECT area_code, day, CAST(n AS BIGINT) AS n_day,
       CAST(sum(n) OVER w AS BIGINT) AS n_28d, sum(n) OVER w / 28.0 AS mean_28d
FROM dense
WINDOW w AS (PARTITION BY area_code ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
"""

AREA_DAILY_ANOMALIES = _DENSE + """
SELECT area_code, day, CAST(n AS BIGINT) AS n, m AS baseline_mean, s AS baseline_sd,
       CASE WHEN s <> 0 THEN (n - m) / s END AS z
FROM (SELECT area_code, day, n,
             avg(n) OVER w AS m, stddev_pop(n) OVER w AS s
      FROM dense
      WINDOW w AS (PARTITION BY area_code ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
WHERE day >= DATE '2020-01-29' AND n > m + 3 * s AND n >= 5
"""

YEAR_OVER_YEAR_MONTHLY_CHANGE = INCIDENTS_CTE + """
, c AS (SELECT area_code, CAST(year(occurred_date) AS INTEGER) AS year,
               CAST(month(occurred_date) AS INTEGER) AS month, count(*) AS n
        FROM incidents WHERE occurred_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.area_code, a.year, a.month, a.n, coalesce(b.n, 0) AS n_prev_year,
       a.n - coalesce(b.n, 0) AS change,
       CASE WHEN coalesce(b.n, 0) <> 0 THEN 100.0 * (a.n - b.n) / b.n END AS pct_change
FROM c a LEFT JOIN c b ON a.area_code IS NOT DISTINCT FROM b.area_code
  AND b.year = a.year - 1 AND b.month = a.month
"""

MONTHLY_CRIME_RANK_CHANGES = INCIDENTS_CTE + """
, c AS (SELECT year(occurred_date) * 12 + month(occurred_date) - 1 AS mi, crime_desc, count(*) AS n
        FROM incidents WHERE occurred_date IS NOT NULL AND crime_desc IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY mi ORDER BY n DESC) AS rnk FROM c)
SELECT printf('%04d-%02d', a.mi // 12, a.mi % 12 + 1) AS year_month, a.crime_desc, a.n,
       CAST(a.rnk AS INTEGER) AS rank, CAST(b.rnk AS INTEGER) AS prev_rank,
       CAST(b.rnk - a.rnk AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON b.crime_desc = a.crime_desc AND b.mi = a.mi - 1
"""

REPORT_DELAY_BY_CRIME_TYPE = INCIDENTS_CTE + """
, d AS (SELECT crime_desc, CAST(reported_date - occurred_date AS INTEGER) AS delay FROM incidents
        WHERE reported_date IS NOT NULL AND occurred_date IS NOT NULL AND crime_desc IS NOT NULL),
r AS (SELECT crime_desc, delay,
             row_number() OVER (PARTITION BY crime_desc ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY crime_desc) AS cnt FROM d)
SELECT crime_desc, count(*) AS reports, avg(delay) AS mean_delay,
       CAST(max(CASE WHEN rn = CAST(ceil(cnt / 2.0) AS BIGINT) THEN delay END) AS INTEGER) AS median_delay,
       CAST(max(delay) AS INTEGER) AS max_delay,
       CAST(count(*) FILTER (WHERE delay >= 30) AS DOUBLE) / count(*) AS late_share
FROM r GROUP BY crime_desc
"""

LATE_REPORTS = INCIDENTS_CTE + """
SELECT DISTINCT incident_id, reported_date, occurred_date, area_code, crime_desc,
       CAST(reported_date - occurred_date AS INTEGER) AS delay_days
FROM incidents WHERE reported_date - occurred_date >= 365
"""

AREA_WEEKLY_REPORT = INCIDENTS_CTE + """
, c AS (SELECT area_code, CAST(date_trunc('week', occurred_date) AS DATE) AS week_start, crime_desc,
               count(*) AS k
        FROM incidents WHERE occurred_date IS NOT NULL GROUP BY 1, 2, 3),
w AS (SELECT area_code, week_start, sum(k) AS n FROM c GROUP BY 1, 2),
t AS (SELECT area_code, week_start, crime_desc FROM (
        SELECT *, row_number() OVER (PARTITION BY area_code, week_start ORDER BY k DESC, crime_desc) AS rn
        FROM c WHERE crime_desc IS NOT NULL) WHERE rn = 1)
SELECT w.area_code, w.week_start, CAST(w.n AS BIGINT) AS n, t.crime_desc AS top_crime_desc,
       CAST(coalesce(p.n, 0) AS BIGINT) AS n_prev_week, CAST(w.n - coalesce(p.n, 0) AS BIGINT) AS change
FROM w LEFT JOIN t ON t.area_code = w.area_code AND t.week_start = w.week_start
LEFT JOIN w p ON p.area_code = w.area_code AND p.week_start = w.week_start - INTERVAL 7 DAY
"""
