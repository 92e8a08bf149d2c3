-- Count lines whose count is not usable, with the reason.
SELECT line, reason FROM (
  SELECT line,
         CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
              WHEN value = '' THEN 'empty_count'
              WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NULL THEN 'overflow'
              WHEN NOT regexp_full_match(value, '[+-]?[0-9]+') THEN 'not_integer'
         END AS reason
  FROM (SELECT line,
               CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
        FROM count_lines))
WHERE reason IS NOT NULL
