"""Reference queries (DuckDB) for the place analyses."""

_NORM = "upper(trim(regexp_replace(location, '\\s+', ' ', 'g')))"

REPEAT_LOCATIONS = f"""
SELECT {_NORM} AS location, count(DISTINCT dr_no) AS reports, count(*) AS rows,
       count(DISTINCT area) AS areas
FROM incident_reports GROUP BY 1 HAVING count(DISTINCT dr_no) >= 20
"""

GEO_GRID_COUNTS = """
WITH r AS (
  SELECT CAST(floor(lat * 100.0) AS INTEGER) AS cell_lat, CAST(floor(lon * 100.0) AS INTEGER) AS cell_lon,
         dr_no, crm_cd
  FROM incident_reports
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
c AS (SELECT cell_lat, cell_lon, crm_cd, count(*) AS k FROM r GROUP BY 1, 2, 3),
t AS (SELECT cell_lat, cell_lon, crm_cd FROM (
        SELECT *, row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY k DESC, crm_cd) AS rn FROM c)
      WHERE rn = 1)
SELECT g.cell_lat, g.cell_lon, g.n, g.reports, t.crm_cd AS top_crm_cd
FROM (SELECT cell_lat, cell_lon, count(*) AS n, count(DISTINCT dr_no) AS reports FROM r GROUP BY 1, 2) g
JOIN t ON t.cell_lat = g.cell_lat AND t.cell_lon = g.cell_lon
"""

LINKED_INCIDENT_PAIRS = f"""
WITH r AS (
  SELECT DISTINCT dr_no, {_NORM} AS location,
         CASE WHEN regexp_full_match(split_part(date_occ, ' ', 1), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(split_part(date_occ, ' ', 1), '%m/%d/%Y') AS DATE) END AS day
  FROM incident_reports)
SELECT a.dr_no AS dr_a, b.dr_no AS dr_b, a.location,
       CAST(min(abs(a.day - b.day)) AS INTEGER) AS days_apart
FROM r a JOIN r b ON a.location = b.location AND a.dr_no < b.dr_no AND abs(a.day - b.day) <= 2
WHERE a.day IS NOT NULL AND b.day IS NOT NULL
GROUP BY 1, 2, 3
"""

PREMISE_RISK_RANKING = f"""
WITH per AS (
  SELECT premis_cd, count(*) AS incidents, count(DISTINCT {_NORM}) AS addresses
  FROM incident_reports GROUP BY premis_cd)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN addresses > 0 THEN incidents / addresses END DESC NULLS LAST,
                                        per.premis_cd NULLS LAST) AS INTEGER) AS rank,
       per.premis_cd, p.premis_desc, incidents, addresses,
       CASE WHEN addresses > 0 THEN CAST(incidents AS DOUBLE) / addresses END AS incidents_per_address
FROM per LEFT JOIN premises p ON p.premis_cd = per.premis_cd
"""

LINKED_INCIDENT_SERIES = "WITH RECURSIVE pairs AS (" + LINKED_INCIDENT_PAIRS + """),
edges AS (SELECT dr_a AS a, dr_b AS b FROM pairs UNION SELECT dr_b, dr_a FROM pairs),
reach(node, other) AS (SELECT a, a FROM edges
                       UNION SELECT e.b, r.other FROM reach r JOIN edges e ON e.a = r.node),
series AS (SELECT node AS dr_no, min(other) AS series_id FROM reach GROUP BY node)
SELECT dr_no, series_id, count(*) OVER (PARTITION BY series_id) AS series_size FROM series
"""
