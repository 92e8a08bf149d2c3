-- Citation counts joined to every title row of the cited id.
SELECT t.doc_id, t.title || '[' || CAST(t.doc_id AS VARCHAR) || ']' AS label, c.cnt
FROM page_titles t
JOIN (SELECT cited AS doc_id, count(*) AS cnt FROM cite_links WHERE cited IS NOT NULL GROUP BY cited) c
  ON t.doc_id = c.doc_id
