-- Comments with tags removed and runs of white space made one space, trimmed.
SELECT p_id,
       regexp_replace(
         regexp_replace(
           regexp_replace(comments, '<[A-Za-z/!][^>]*>', '', 'g'),
           '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'),
         '^ | $', '', 'g') AS comments
FROM applicants
