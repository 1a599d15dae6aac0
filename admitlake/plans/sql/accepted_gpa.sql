-- Mean GPA of accepted fall 2024 rows.
SELECT avg(gpa) AS avg_gpa
FROM applicants
WHERE contains(lower(term), 'fall') AND contains(lower(term), '2024')
  AND starts_with(lower(status), 'accept')
