-- Rows, NULL keys, exact repeats, distinct keys and repeated keys per corpus table.
SELECT 'articles' AS table_name, count(*) AS rows, count(*) FILTER (WHERE doc_id IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM articles)) AS repeated_rows,
       count(DISTINCT doc_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT doc_id FROM articles WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2)) AS multi_keys
FROM articles
UNION ALL
SELECT 'page_titles', count(*), count(*) FILTER (WHERE doc_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM page_titles)),
       count(DISTINCT doc_id),
       (SELECT count(*) FROM (SELECT doc_id FROM page_titles WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) >= 2))
FROM page_titles
UNION ALL
SELECT 'cite_links', count(*), count(*) FILTER (WHERE cited IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cite_links)),
       count(DISTINCT cited),
       (SELECT count(*) FROM (SELECT cited FROM cite_links WHERE cited IS NOT NULL GROUP BY cited HAVING count(*) >= 2))
FROM cite_links
