-- The ten items with the largest totals of valid counts, ties by item.
WITH v AS (
  SELECT item, TRY_CAST(value AS BIGINT) AS cnt
  FROM (SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS item,
               CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
        FROM count_lines)
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, item) AS INTEGER) AS rank, item, cnt
  FROM (SELECT item, CAST(sum(cnt) AS BIGINT) AS cnt FROM v GROUP BY item))
WHERE rank <= 10
