"""Reference queries (DuckDB) for the demographics reports."""

from blotter.plans.oracle_common import INCIDENTS_CTE

VICTIM_COUNTS = INCIDENTS_CTE + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE victim_sex = 'F') AS females,
       count(*) FILTER (WHERE victim_sex = 'M') AS males
FROM incidents
"""

MEAN_VICTIM_AGE = INCIDENTS_CTE + """
SELECT CAST(sum(victim_age) FILTER (WHERE victim_sex IN ('F', 'M'))
            // nullif(count(victim_age) FILTER (WHERE victim_sex IN ('F', 'M')), 0) AS BIGINT) AS mean_age,
       CAST(sum(victim_age) // nullif(count(*) FILTER (WHERE victim_sex IN ('F', 'M')), 0) AS BIGINT)
         AS mean_age_as_written
FROM incidents
"""

MEAN_VICTIM_AGE_BY_SEX = INCIDENTS_CTE + """
SELECT victim_sex, CAST(sum(victim_age) // count(victim_age) AS BIGINT) AS mean_age
FROM incidents WHERE victim_sex IN ('F', 'M') AND victim_age IS NOT NULL
GROUP BY victim_sex ORDER BY victim_sex
"""

VICTIM_SHARE = INCIDENTS_CTE + """
SELECT CAST(100 * count(*) FILTER (WHERE victim_sex IN ('F', 'M')) // nullif(count(*), 0) AS BIGINT)
         AS pct_with_victim,
       CAST(100 - 100 * count(*) FILTER (WHERE victim_sex IN ('F', 'M')) // nullif(count(*), 0) AS BIGINT)
         AS pct_without_victim
FROM incidents
"""

BUSIEST_REPORT_DATES = INCIDENTS_CTE + """
SELECT reported_date, count(*) AS n FROM incidents WHERE reported_date IS NOT NULL
GROUP BY reported_date ORDER BY n DESC, reported_date LIMIT 10
"""

BUSIEST_ARMED_REPORT_DATES = INCIDENTS_CTE + """
SELECT reported_date, count(*) AS n FROM incidents
WHERE reported_date IS NOT NULL AND weapon_code IS NOT NULL
GROUP BY reported_date ORDER BY n DESC, reported_date LIMIT 10
"""

MEAN_VICTIM_AGE_BY_AREA = INCIDENTS_CTE + """
SELECT area_code, victim_sex, count(*) AS victims, avg(victim_age) AS mean_age,
       CAST(sum(victim_age) // count(victim_age) AS BIGINT) AS mean_age_truncated
FROM incidents WHERE victim_sex IN ('F', 'M') AND victim_age > 0
GROUP BY area_code, victim_sex
"""
