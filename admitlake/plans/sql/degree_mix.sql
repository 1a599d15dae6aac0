-- Rows of the latest term by degree group, with percents.
WITH yr AS (
  SELECT coalesce(
    (SELECT CAST(year(max(date_added)) AS INTEGER) FROM applicants),
    (SELECT max(CAST(d AS INTEGER)) FROM (SELECT unnest(regexp_extract_all(term, '[0-9]+')) AS d FROM applicants) r
      WHERE length(d) = 4 AND (starts_with(d, '19') OR starts_with(d, '20')))) AS year),
sc AS (
  SELECT s.season,
         (SELECT count(*) FROM applicants a
           WHERE contains(lower(a.term), lower(s.season)) AND contains(a.term, CAST(yr.year AS VARCHAR))) AS c
  FROM (VALUES ('Fall'), ('Spring'), ('Summer'), ('Winter')) s(season), yr),
pick AS (SELECT season, c FROM sc ORDER BY c DESC, season LIMIT 1),
lt AS (
  SELECT yr.year, CASE WHEN yr.year IS NOT NULL AND pick.c > 0 THEN pick.season END AS season
  FROM yr, pick),
inn AS (
  SELECT a.* FROM applicants a, lt
  WHERE lt.year IS NULL
     OR (contains(a.term, CAST(lt.year AS VARCHAR))
         AND (lt.season IS NULL OR contains(lower(a.term), lower(lt.season))))),
grouped AS (
  SELECT CASE WHEN contains(lower(degree), 'phd') THEN 'PhD'
              WHEN contains(lower(degree), 'master') THEN 'Masters'
              WHEN trim(degree, ' ') <> '' THEN trim(degree, ' ')
              ELSE 'Other' END AS degree, count(*) AS n
  FROM inn GROUP BY 1),
totals AS (SELECT degree, n, sum(n) OVER () AS total FROM grouped)
SELECT CAST(row_number() OVER (ORDER BY n DESC, degree) AS INTEGER) AS rank, degree,
       CAST(n AS BIGINT) AS n, CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS pct
FROM totals
