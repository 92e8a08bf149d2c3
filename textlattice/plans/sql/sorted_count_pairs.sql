-- Raw count-line pairs with their 1-based position in byte order of key, then value.
SELECT CAST(row_number() OVER (ORDER BY key, value) AS BIGINT) AS pos, key, value
FROM (SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS key,
             CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
      FROM count_lines)
