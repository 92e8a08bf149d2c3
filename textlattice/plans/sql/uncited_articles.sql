-- Article ids that no link cites, with their number of article rows.
SELECT doc_id, count(*) AS records FROM articles
WHERE doc_id NOT IN (SELECT cited FROM cite_links WHERE cited IS NOT NULL)
GROUP BY doc_id
