-- Percent of fall 2024 rows whose status starts with accept, half-up to two places.
WITH t AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE starts_with(lower(status), 'accept')) AS k
  FROM applicants
  WHERE contains(lower(term), 'fall') AND contains(lower(term), '2024'))
SELECT CASE WHEN total = 0 THEN 0.0 ELSE CAST((20000 * k + total) // (2 * total) AS DOUBLE) / 100 END AS pct
FROM t
