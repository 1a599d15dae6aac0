-- Mean GRE per first status word for rows dated in 2025.
SELECT split_part(trim(status, ' '), ' ', 1) AS category, CAST(count(*) AS BIGINT) AS n, avg(gre) AS avg_gre
FROM applicants
WHERE year(date_added) = 2025 AND status IS NOT NULL
GROUP BY 1
