-- Share of American, international and other rows per university key for fall 2024.
WITH keyed AS (
  SELECT CASE WHEN coalesce(trim(llm_generated_university, ' '), '') = ''
              THEN trim(split_part(program, ' - ', 1), ' ')
              ELSE trim(llm_generated_university, ' ') END AS university,
         lower(trim(us_or_international, ' ')) AS o
  FROM applicants
  WHERE contains(lower(term), 'fall') AND contains(lower(term), '2024')),
grouped AS (
  SELECT university, count(*) AS n,
         count(*) FILTER (WHERE o = 'american') AS am,
         count(*) FILTER (WHERE o = 'international') AS intl
  FROM keyed WHERE university IS NOT NULL AND university <> '' GROUP BY university)
SELECT university, CAST(n AS BIGINT) AS n,
       CAST((20000 * am + n) // (2 * n) AS DOUBLE) / 100 AS pct_american,
       CAST((20000 * intl + n) // (2 * n) AS DOUBLE) / 100 AS pct_international,
       CAST((20000 * (n - am - intl) + n) // (2 * n) AS DOUBLE) / 100 AS pct_other
FROM grouped
