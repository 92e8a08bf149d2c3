-- Title rows and citation counts stacked with a source tag.
SELECT doc_id, title AS value, 'title' AS source FROM page_titles
UNION ALL
SELECT cited AS doc_id, CAST(count(*) AS VARCHAR) AS value, 'count' AS source
FROM cite_links WHERE cited IS NOT NULL GROUP BY cited
