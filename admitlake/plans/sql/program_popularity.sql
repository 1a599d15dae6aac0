-- Ten most frequent standardized programs per calendar year of date_added.
WITH grouped AS (
  SELECT CAST(year(date_added) AS INTEGER) AS year, trim(llm_generated_program, ' ') AS program,
         CAST(count(*) AS BIGINT) AS n
  FROM applicants
  WHERE date_added IS NOT NULL AND coalesce(trim(llm_generated_program, ' '), '') <> ''
  GROUP BY 1, 2),
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, program) AS INTEGER) AS rank,
         program, n FROM grouped)
SELECT * FROM ranked WHERE rank <= 10
