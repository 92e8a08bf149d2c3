-- Title-file pairs (title, id text) with their 1-based position in byte order.
SELECT CAST(row_number() OVER (ORDER BY key, value) AS BIGINT) AS pos, key, value
FROM (SELECT title AS key, coalesce(CAST(doc_id AS VARCHAR), '') AS value FROM page_titles)
