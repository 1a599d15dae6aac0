-- Master's rows naming hopkins and computer science, any term.
SELECT CAST(count(*) AS BIGINT) AS n
FROM applicants
WHERE (contains(lower(llm_generated_university), 'hopkins') OR contains(lower(program), 'hopkins'))
  AND (contains(lower(llm_generated_program), 'computer science') OR contains(lower(program), 'computer science'))
  AND contains(lower(degree), 'master')
