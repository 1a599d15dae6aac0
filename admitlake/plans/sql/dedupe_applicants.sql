-- The row with the smallest p_id of each (url, date_added, program), nulls equal.
SELECT p_id, program, comments, date_added, url, status, term, us_or_international,
       gpa, gre, gre_v, gre_aw, degree, llm_generated_program, llm_generated_university
FROM applicants
QUALIFY row_number() OVER (PARTITION BY url, date_added, program ORDER BY p_id) = 1
