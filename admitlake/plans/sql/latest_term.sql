-- Latest admission year (from dates, else from terms), its busiest season,
-- the label and the number of rows the label selects.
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
         AND (lt.season IS NULL OR contains(lower(a.term), lower(lt.season)))))
SELECT lt.season, lt.year,
       CASE WHEN lt.year IS NULL THEN 'the entire dataset'
            WHEN lt.season IS NULL THEN CAST(lt.year AS VARCHAR)
            ELSE lt.season || ' ' || CAST(lt.year AS VARCHAR) END AS label,
       (SELECT CAST(count(*) AS BIGINT) FROM inn) AS rows
FROM lt
