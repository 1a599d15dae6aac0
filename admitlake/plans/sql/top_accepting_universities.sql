-- Five university keys with the most acceptances among rows whose term mentions 2025.
WITH keyed AS (
  SELECT CASE WHEN coalesce(trim(llm_generated_university, ' '), '') = ''
              THEN trim(split_part(program, ' - ', 1), ' ')
              ELSE trim(llm_generated_university, ' ') END AS university
  FROM applicants
  WHERE contains(lower(term), '2025') AND starts_with(lower(status), 'accept')),
grouped AS (
  SELECT university, CAST(count(*) AS BIGINT) AS n FROM keyed
  WHERE university IS NOT NULL AND university <> '' GROUP BY university)
SELECT CAST(row_number() OVER (ORDER BY n DESC, university) AS INTEGER) AS rank, university, n
FROM grouped ORDER BY n DESC, university LIMIT 5
