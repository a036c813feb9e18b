"""Reference queries (DuckDB) for the MO code reports."""

MO_CODE_COUNTS = """
SELECT mo_code, count(*) AS n
FROM (SELECT unnest(string_split(mocodes, ' ')) AS mo_code FROM incident_reports
      WHERE mocodes IS NOT NULL)
GROUP BY mo_code ORDER BY n DESC, mo_code
"""

MO_CODE_ROWS = """
SELECT dr_no AS incident_id, unnest(string_split(mocodes, ' ')) AS mo_code
FROM incident_reports WHERE mocodes IS NOT NULL
"""

MO_CODE_COUNTS_DESCRIBED = """
WITH counts AS (
  SELECT mo_code, count(*) AS n
  FROM (SELECT unnest(string_split(mocodes, ' ')) AS mo_code FROM incident_reports
        WHERE mocodes IS NOT NULL)
  GROUP BY mo_code)
SELECT c.mo_code, d.mo_desc, d.mo_desc IS NOT NULL AS known, c.n,
       CAST(c.n AS DOUBLE) / (SELECT sum(n) FROM counts) AS share
FROM counts c LEFT JOIN mo_dictionary d ON c.mo_code = d.mo_code
"""

MO_CODES_PER_REPORT = """
SELECT CAST(coalesce(len(list_filter(string_split(mocodes, ' '), lambda x: x <> '')), 0) AS INTEGER) AS codes,
       count(*) AS reports
FROM incident_reports GROUP BY 1 ORDER BY 1
"""

MO_CODE_PAIRS = """
WITH sets AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> '')) AS codes
  FROM incident_reports WHERE mocodes IS NOT NULL),
toks AS (SELECT DISTINCT rid, unnest(codes) AS code FROM sets)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS n
FROM toks a JOIN toks b ON a.rid = b.rid AND a.code < b.code
GROUP BY 1, 2 HAVING count(*) >= 10
"""

TOP_MO_CODES_BY_CRIME_TYPE = """
SELECT crm_cd, CAST(rnk AS INTEGER) AS rank, mo_code, n FROM (
  SELECT crm_cd, mo_code, n,
         row_number() OVER (PARTITION BY crm_cd ORDER BY n DESC, mo_code) AS rnk
  FROM (SELECT crm_cd, mo_code, count(*) AS n
        FROM (SELECT crm_cd, unnest(string_split(mocodes, ' ')) AS mo_code FROM incident_reports
              WHERE mocodes IS NOT NULL)
        WHERE mo_code <> '' GROUP BY crm_cd, mo_code))
WHERE rnk <= 5
"""

MO_CODE_COMMUNITIES = """
WITH RECURSIVE sets AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter(string_split(mocodes, ' '), lambda x: x <> '')) AS codes
  FROM incident_reports WHERE mocodes IS NOT NULL),
toks AS (SELECT DISTINCT rid, unnest(codes) AS code FROM sets),
single AS (SELECT code, count(*) AS rows_with FROM toks GROUP BY code),
both_ AS (SELECT a.code AS a, b.code AS b, count(*) AS n
          FROM toks a JOIN toks b ON a.rid = b.rid AND a.code < b.code GROUP BY 1, 2),
links AS (SELECT l.a, l.b FROM both_ l JOIN single sa ON sa.code = l.a JOIN single sb ON sb.code = l.b
          WHERE l.n >= 10 AND l.n >= 0.2 * least(sa.rows_with, sb.rows_with)),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (SELECT code, code FROM single
                       UNION SELECT e.b, r.other FROM reach r JOIN edges e ON e.a = r.node),
comm AS (SELECT node AS mo_code, min(other) AS community_id FROM reach GROUP BY node)
SELECT mo_code, community_id, count(*) OVER (PARTITION BY community_id) AS community_size FROM comm
"""

FREQUENT_MO_CODE_SETS = """
WITH RECURSIVE toks AS (
  SELECT DISTINCT dr_no, code FROM (SELECT dr_no, unnest(string_split(mocodes, ' ')) AS code FROM incident_reports) WHERE code <> ''),
least AS (SELECT greatest(5, ceil(count(DISTINCT dr_no) / 5000)) AS least FROM toks),
-- Every subset of a number's frequent codes, one larger code at a time; of
-- two codes, only those that are frequent together are extended.
frequent AS (SELECT code FROM toks, least GROUP BY code, least HAVING count(*) >= least),
own AS (SELECT * FROM toks SEMI JOIN frequent USING (code)),
pairs AS (SELECT a.code AS a, b.code AS b FROM own a JOIN own b ON a.dr_no = b.dr_no AND a.code < b.code, least GROUP BY 1, 2, least HAVING count(*) >= least),
subsets AS (
  SELECT o.dr_no, [p.a, p.b] AS codes FROM pairs p JOIN own o ON o.code = p.a JOIN own q ON q.dr_no = o.dr_no AND q.code = p.b
  UNION ALL
  SELECT s.dr_no, list_append(s.codes, o.code)
  FROM subsets s JOIN own o ON o.dr_no = s.dr_no JOIN pairs p ON p.a = s.codes[-1] AND p.b = o.code JOIN pairs q ON q.a = s.codes[1] AND q.b = o.code)
SELECT array_to_string(codes, ' ') AS mo_codes, CAST(len(codes) AS INTEGER) AS size, count(*) AS n
FROM subsets, least WHERE len(codes) >= 3 GROUP BY codes, least HAVING count(*) >= least
"""
