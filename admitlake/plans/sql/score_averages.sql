-- Mean of each score over its own non-null values.
SELECT avg(gpa) AS avg_gpa, avg(gre) AS avg_gre, avg(gre_v) AS avg_gre_v, avg(gre_aw) AS avg_gre_aw
FROM applicants
