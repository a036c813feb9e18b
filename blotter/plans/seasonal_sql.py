"""Reference queries (DuckDB) stating what each seasonal report returns."""

from blotter.plans.oracle_common import INCIDENTS_CTE

TOP_CRIME_TYPES = INCIDENTS_CTE + """
SELECT crime_desc, count(*) AS n FROM incidents WHERE crime_desc IS NOT NULL
GROUP BY crime_desc ORDER BY n DESC, crime_desc LIMIT 10
"""

TOP_WEAPONS = INCIDENTS_CTE + """
SELECT weapon_desc, count(*) AS n FROM incidents
WHERE weapon_desc IS NOT NULL AND weapon_desc <> 'None'
GROUP BY weapon_desc ORDER BY n DESC, weapon_desc LIMIT 10
"""

INCIDENTS_BY_HOUR = INCIDENTS_CTE + """
SELECT hour, count(*) AS n FROM incidents WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
"""

INCIDENTS_BY_WEEKDAY = INCIDENTS_CTE + """
SELECT CAST(isodow(occurred_date) AS INTEGER) AS weekday, count(*) AS n
FROM incidents WHERE occurred_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

INCIDENTS_BY_WEEKDAY_AS_WRITTEN = INCIDENTS_CTE + """
SELECT CAST(dayofweek(CAST(date_trunc('month', occurred_date) + INTERVAL 1 MONTH AS DATE)
                      + CAST(day(occurred_date) - 1 AS INTEGER)) + 1 AS INTEGER) AS weekday,
       count(*) AS n
FROM incidents WHERE occurred_date IS NOT NULL GROUP BY 1 ORDER BY n, weekday
"""

INCIDENTS_BY_MONTH = INCIDENTS_CTE + """
SELECT strftime(occurred_date, '%Y-%m') AS year_month, count(*) AS n
FROM incidents WHERE occurred_date < DATE '2022-01-01' GROUP BY 1 ORDER BY 1
"""

TOP_CRIMES_BY_HOUR = INCIDENTS_CTE + """
, top AS (SELECT crime_desc FROM incidents WHERE crime_desc IS NOT NULL
          GROUP BY crime_desc ORDER BY count(*) DESC, crime_desc LIMIT 10)
SELECT hour, crime_desc, count(*) AS n FROM incidents
WHERE crime_desc IN (SELECT crime_desc FROM top) AND hour IS NOT NULL
GROUP BY hour, crime_desc ORDER BY hour, crime_desc
"""

TOP_CRIMES_BY_MONTH = INCIDENTS_CTE + """
, top AS (SELECT crime_desc FROM incidents WHERE crime_desc IS NOT NULL
          GROUP BY crime_desc ORDER BY count(*) DESC, crime_desc LIMIT 10)
SELECT strftime(occurred_date, '%Y-%m') AS year_month, crime_desc, count(*) AS n FROM incidents
WHERE crime_desc IN (SELECT crime_desc FROM top) AND occurred_date < DATE '2022-01-01'
GROUP BY 1, 2 ORDER BY 1, 2
"""

TOP_WEAPONS_BY_HOUR = INCIDENTS_CTE + """
, top AS (SELECT weapon_desc FROM incidents WHERE weapon_desc IS NOT NULL AND weapon_desc <> 'None'
          GROUP BY weapon_desc ORDER BY count(*) DESC, weapon_desc LIMIT 10)
SELECT hour, weapon_desc, count(*) AS n FROM incidents
WHERE weapon_desc IN (SELECT weapon_desc FROM top) AND hour IS NOT NULL
GROUP BY hour, weapon_desc ORDER BY hour, weapon_desc
"""

TOP_WEAPONS_BY_MONTH = INCIDENTS_CTE + """
, top AS (SELECT weapon_desc FROM incidents WHERE weapon_desc IS NOT NULL AND weapon_desc <> 'None'
          GROUP BY weapon_desc ORDER BY count(*) DESC, weapon_desc LIMIT 10)
SELECT strftime(occurred_date, '%Y-%m') AS year_month, weapon_desc, count(*) AS n FROM incidents
WHERE weapon_desc IN (SELECT weapon_desc FROM top) AND occurred_date < DATE '2022-01-01'
GROUP BY 1, 2 ORDER BY 1, 2
"""

AGE_BANDS_BY_MONTH = INCIDENTS_CTE + """
SELECT strftime(occurred_date, '%Y-%m') AS year_month,
       CASE WHEN victim_age < 18 THEN '<18' WHEN victim_age < 25 THEN '18-25'
            WHEN victim_age < 40 THEN '25-40' WHEN victim_age < 60 THEN '40-60'
            ELSE '>=60' END AS age_band,
       count(*) AS n
FROM incidents WHERE occurred_date < DATE '2022-01-01' AND victim_age > 0
GROUP BY 1, 2 ORDER BY 1, 2
"""

VICTIM_SEX_BY_MONTH = INCIDENTS_CTE + """
SELECT strftime(occurred_date, '%Y-%m') AS year_month, victim_sex, count(*) AS n
FROM incidents WHERE occurred_date < DATE '2022-01-01' AND victim_sex IN ('F', 'M')
GROUP BY 1, 2 ORDER BY 1, 2
"""

INCIDENT_FEATURES = INCIDENTS_CTE + """
SELECT CAST(incident_id AS VARCHAR) AS id,
       CAST(year(occurred_date) AS INTEGER) AS year,
       CAST(month(occurred_date) AS INTEGER) AS month,
       CAST(day(occurred_date) AS INTEGER) AS day,
       hour, crime_desc AS "desc", victim_age AS age,
       coalesce(victim_sex, 'X') AS gender, coalesce(weapon_desc, 'None') AS weapon
FROM incidents
"""

LOAD_INCIDENTS = INCIDENTS_CTE + """
SELECT incident_id, reported_date, occurred_date, time_hhmm, hour, area_code, area_name,
       crime_desc, mo_codes, victim_age, victim_sex, weapon_code, weapon_desc
FROM incidents
"""

INCIDENT_PREVIEW = LOAD_INCIDENTS + """
ORDER BY incident_id, reported_date NULLS LAST, occurred_date NULLS LAST, time_hhmm NULLS LAST,
         hour NULLS LAST, area_code NULLS LAST, area_name NULLS LAST, crime_desc NULLS LAST,
         mo_codes NULLS LAST, victim_age NULLS LAST, victim_sex NULLS LAST,
         weapon_code NULLS LAST, weapon_desc NULLS LAST
LIMIT 20
"""
