-- GPA count and half-up rounded mean GPA of the latest term's five largest university keys.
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
keyed AS (SELECT CASE WHEN coalesce(trim(llm_generated_university, ' '), '') = ''
              THEN trim(split_part(program, ' - ', 1), ' ')
              ELSE trim(llm_generated_university, ' ') END AS university, CAST(round(gpa * 1000000) AS HUGEINT) AS g FROM inn),
grouped AS (
  SELECT university, count(*) AS n, count(g) AS n_gpa, sum(g) AS s
  FROM keyed WHERE university IS NOT NULL AND university <> '' GROUP BY university)
SELECT CAST(row_number() OVER (ORDER BY n DESC, university) AS INTEGER) AS rank, university,
       CAST(n_gpa AS BIGINT) AS n_gpa,
       CASE WHEN n_gpa > 0 THEN CAST(sign(s) * ((200 * abs(s) + n_gpa * 1000000) // (2 * n_gpa * 1000000)) AS DOUBLE) / 100 END AS avg_gpa
FROM grouped ORDER BY n DESC, university LIMIT 5
