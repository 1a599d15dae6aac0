-- Rows whose term mentions fall and 2024, ignoring case.
SELECT CAST(count(*) AS BIGINT) AS n
FROM applicants
WHERE contains(lower(term), 'fall') AND contains(lower(term), '2024')
