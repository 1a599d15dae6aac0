-- Mean GPA of American applicants whose term mentions fall and 2024.
SELECT avg(gpa) AS avg_gpa
FROM applicants
WHERE contains(lower(term), 'fall') AND contains(lower(term), '2024')
  AND lower(us_or_international) = 'american'
