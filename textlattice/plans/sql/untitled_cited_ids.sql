-- Cited ids that no title row names, with their citation counts.
SELECT cited, count(*) AS cnt FROM cite_links
WHERE cited IS NOT NULL AND cited NOT IN (SELECT doc_id FROM page_titles WHERE doc_id IS NOT NULL)
GROUP BY cited
