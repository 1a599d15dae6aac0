-- Rows and decisions per standardized program and calendar year of date_added.
WITH rows AS (
  SELECT trim(llm_generated_program, ' ') AS program, CAST(year(date_added) AS INTEGER) AS year,
         lower(split_part(trim(status, ' '), ' ', 1)) AS w
  FROM applicants
  WHERE date_added IS NOT NULL AND coalesce(trim(llm_generated_program, ' '), '') <> '')
SELECT program, year, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE w = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE w = 'rejected') AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE w = 'wait') AS BIGINT) AS wait,
       CAST(count(*) FILTER (WHERE w = 'interview') AS BIGINT) AS interview,
       CAST((20000 * count(*) FILTER (WHERE w = 'accepted') + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_accepted
FROM rows GROUP BY 1, 2
