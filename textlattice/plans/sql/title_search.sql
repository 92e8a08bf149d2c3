-- The ten most cited ids with exactly one title row whose title contains 'the'.
WITH t AS (SELECT doc_id, min(title) AS title FROM page_titles
           WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) = 1),
     m AS (SELECT DISTINCT doc_id FROM page_titles WHERE contains(title, 'the')),
     c AS (SELECT cited AS doc_id, count(*) AS cnt FROM cite_links WHERE cited IS NOT NULL GROUP BY cited)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(c.cnt, 0) DESC, t.doc_id) AS INTEGER) AS rank,
         t.doc_id, t.title || '[' || CAST(t.doc_id AS VARCHAR) || ']' AS label,
         CAST(coalesce(c.cnt, 0) AS BIGINT) AS cnt
  FROM t JOIN m ON t.doc_id = m.doc_id LEFT JOIN c ON t.doc_id = c.doc_id)
WHERE rank <= 10
