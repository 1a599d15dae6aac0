-- Percent of all rows whose origin is international, half-up to two places.
SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE CAST((20000 * count(*) FILTER (WHERE lower(us_or_international) = 'international') + count(*))
                      // (2 * count(*)) AS DOUBLE) / 100 END AS pct
FROM applicants
