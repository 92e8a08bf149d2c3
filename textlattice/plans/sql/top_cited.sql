-- The ten most cited values, ties by cited with the NULL group last.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, cited ASC NULLS LAST) AS INTEGER) AS rank, cited, cnt
  FROM (SELECT cited, count(*) AS cnt FROM cite_links GROUP BY cited))
WHERE rank <= 10
