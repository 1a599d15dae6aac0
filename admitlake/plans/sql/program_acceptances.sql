-- Accepted PhD rows naming georgetown and computer science whose term mentions 2024.
SELECT CAST(count(*) AS BIGINT) AS n
FROM applicants
WHERE (contains(lower(llm_generated_university), 'georgetown') OR contains(lower(program), 'georgetown'))
  AND (contains(lower(llm_generated_program), 'computer science') OR contains(lower(program), 'computer science'))
  AND contains(lower(degree), 'phd')
  AND contains(lower(term), '2024')
  AND starts_with(lower(status), 'accept')
