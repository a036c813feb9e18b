"""Reference queries (DuckDB) for seasonal adjustment, late reports and hot spots."""

from blotter.plans.oracle_common import INCIDENTS_CTE

SEASONALLY_ADJUSTED_CRIMES = INCIDENTS_CTE + """,
dated AS (SELECT crime_desc, date_trunc('month', occurred_date) AS m FROM incidents WHERE crime_desc IS NOT NULL AND year(occurred_date) BETWEEN 2020 AND 2025),
months AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
series AS (
  SELECT crime_desc, months.m, (SELECT count(*) FROM dated d WHERE d.crime_desc = t.crime_desc AND d.m = months.m) AS n
  FROM (SELECT DISTINCT crime_desc FROM dated) t, months),
trends AS (
  SELECT a.crime_desc, a.m, any_value(a.n) AS n,
         CASE WHEN count(*) = 13 THEN sum(CASE WHEN b.m IN (a.m - INTERVAL 6 MONTH, a.m + INTERVAL 6 MONTH) THEN b.n / 2 ELSE b.n END) / 12 END AS trend
  FROM series a JOIN series b ON a.crime_desc = b.crime_desc AND b.m BETWEEN a.m - INTERVAL 6 MONTH AND a.m + INTERVAL 6 MONTH GROUP BY 1, 2),
raws AS (SELECT crime_desc, month(m) AS season, avg(n / trend) FILTER (trend > 0) AS raw FROM trends GROUP BY 1, 2),
totals AS (SELECT crime_desc, sum(raw) AS total FROM raws GROUP BY 1 HAVING count(raw) = 12 AND sum(raw) > 0)
SELECT crime_desc, strftime(m, '%Y-%m') AS year_month, n, trend, raw * 12 / total AS seasonal_index, CASE WHEN raw > 0 THEN n / (raw * 12 / total) END AS adjusted_n
FROM trends JOIN raws USING (crime_desc) JOIN totals USING (crime_desc) WHERE season = month(m)
"""

LATE_REPORT_NOWCAST = INCIDENTS_CTE + """,
firsts AS (SELECT min(occurred_date) AS o, min(reported_date) AS r FROM incidents GROUP BY incident_id),
kept AS (
  SELECT date_trunc('month', o) AS m, date_diff('month', o, r) AS delay, date_trunc('month', r) AS r FROM firsts WHERE date_diff('month', o, r) BETWEEN 0 AND 24),
aged AS (SELECT m, delay, date_diff('month', m, (SELECT max(r) FROM kept)) AS age FROM kept),
growth AS (
  SELECT k, coalesce(count(*) FILTER (delay <= k + 1) / nullif(count(*) FILTER (delay <= k), 0), 1) AS g
  FROM range(24) t(k) LEFT JOIN aged ON age > k GROUP BY 1),
months AS (SELECT m, age, count(*) AS reported FROM aged GROUP BY 1, 2)
SELECT strftime(m, '%Y-%m') AS year_month, any_value(reported) AS reported, any_value(reported) * coalesce(product(g), 1) AS expected,
       any_value(reported) * coalesce(product(g), 1) - any_value(reported) AS unreported
FROM months LEFT JOIN growth ON k >= age GROUP BY m
"""

HOTSPOT_BACKTEST = INCIDENTS_CTE + """,
once AS (
  SELECT min({'d': occurred_date, 'y': lat, 'x': lon}) AS p FROM incidents
  WHERE occurred_date IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0) GROUP BY incident_id),
spots AS (SELECT CAST(date_trunc('month', p.d) AS DATE) AS m, floor(p.y * 100) AS y, floor(p.x * 100) AS x FROM once),
months AS (SELECT m, count(*) AS reports FROM spots GROUP BY 1),
year AS (
  SELECT months.m, y, x, count(*) AS n FROM months JOIN spots ON spots.m >= months.m - INTERVAL 12 MONTH AND spots.m < months.m GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY n DESC, y, x) AS place, count(*) OVER (PARTITION BY m) AS cells FROM year),
hot AS (SELECT *, CAST(ceil(cells / 20) AS BIGINT) AS hot_cells FROM ranked WHERE place <= ceil(cells / 20))
SELECT strftime(hot.m, '%Y-%m') AS year_month, cells, hot_cells, reports, count(spots.m) AS hits,
       count(spots.m) / reports AS hit_rate, count(spots.m) / reports / (hot_cells / cells) AS gain
FROM hot JOIN months USING (m) LEFT JOIN spots ON spots.m = hot.m AND spots.y = hot.y AND spots.x = hot.x GROUP BY hot.m, cells, hot_cells, reports
"""
