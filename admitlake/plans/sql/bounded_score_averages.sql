-- Score means with GPA above 5.0 and GRE above 400 treated as missing.
SELECT avg(CASE WHEN gpa <= 5.0 THEN gpa END) AS avg_gpa,
       avg(CASE WHEN gre <= 400 THEN gre END) AS avg_gre,
       avg(gre_v) AS avg_gre_v, avg(gre_aw) AS avg_gre_aw
FROM applicants
