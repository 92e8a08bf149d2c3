WITH RECURSIVE links AS (
    SELECT DISTINCT citing, cited FROM cite_links WHERE cited IS NOT NULL
), reached(doc_id, clicks) USING KEY (doc_id) AS (
    SELECT min(citing), 0 FROM cite_links
    UNION
    SELECT DISTINCT l.cited, r.clicks + 1
    FROM reached r JOIN links l ON l.citing = r.doc_id
    WHERE l.cited NOT IN (SELECT doc_id FROM recurring.reached)
)
SELECT doc_id, clicks FROM reached
