-- The ten most cited ids among those with exactly one title row, ties by doc_id.
WITH t AS (SELECT doc_id, min(title) AS title FROM page_titles
           WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) = 1),
     c AS (SELECT cited AS doc_id, count(*) AS cnt FROM cite_links WHERE cited IS NOT NULL GROUP BY cited)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, doc_id) AS INTEGER) AS rank, doc_id,
         title || '[' || CAST(doc_id AS VARCHAR) || ']' AS label, cnt
  FROM t JOIN c USING (doc_id))
WHERE rank <= 10
