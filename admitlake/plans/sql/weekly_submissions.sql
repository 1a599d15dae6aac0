-- Rows and acceptances per Monday-start week with a running total.
WITH grouped AS (
  SELECT CAST(date_trunc('week', date_added) AS DATE) AS week, count(*) AS n,
         count(*) FILTER (WHERE starts_with(lower(status), 'accept')) AS accepted
  FROM applicants WHERE date_added IS NOT NULL GROUP BY 1)
SELECT week, CAST(n AS BIGINT) AS n, CAST(accepted AS BIGINT) AS accepted,
       CAST(sum(n) OVER (ORDER BY week) AS BIGINT) AS cumulative
FROM grouped
