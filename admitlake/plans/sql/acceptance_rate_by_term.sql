-- Rows, acceptances and acceptance percent for every season and every
-- four-digit 19xx/20xx number found in any term; a row counts for each pair
-- its term contains.
WITH years AS (
  SELECT DISTINCT CAST(d AS INTEGER) AS year
  FROM (SELECT unnest(regexp_extract_all(term, '[0-9]+')) AS d FROM applicants) r
  WHERE length(d) = 4 AND (starts_with(d, '19') OR starts_with(d, '20'))),
seasons AS (SELECT * FROM (VALUES ('Fall'), ('Spring'), ('Summer'), ('Winter')) s(season)),
pairs AS (
  SELECT s.season, y.year, starts_with(lower(a.status), 'accept') AS acc
  FROM applicants a
  JOIN years y ON contains(a.term, CAST(y.year AS VARCHAR))
  JOIN seasons s ON contains(lower(a.term), lower(s.season))),
grouped AS (
  SELECT season, year, count(*) AS n, count(*) FILTER (WHERE acc) AS accepted FROM pairs GROUP BY 1, 2)
SELECT season, year, CAST(n AS BIGINT) AS n, CAST(accepted AS BIGINT) AS accepted,
       CAST((20000 * accepted + n) // (2 * n) AS DOUBLE) / 100 AS pct
FROM grouped
