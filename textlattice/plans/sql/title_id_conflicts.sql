-- Ids with two or more title rows, with all their titles in byte order.
SELECT doc_id, count(*) AS title_rows, list(title ORDER BY title) AS titles
FROM page_titles WHERE doc_id IS NOT NULL
GROUP BY doc_id HAVING count(*) >= 2
