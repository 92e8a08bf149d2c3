-- Typed (item, cnt) pairs of the lines whose count is a signed 64-bit integer.
SELECT item, TRY_CAST(value AS BIGINT) AS cnt
FROM (SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS item,
             CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
      FROM count_lines)
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
