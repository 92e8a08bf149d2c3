-- The ten uniquely titled records with the most hits of 'the', ties by doc_id.
WITH t AS (SELECT doc_id, min(title) AS title FROM page_titles
           WHERE doc_id IS NOT NULL GROUP BY doc_id HAVING count(*) = 1),
     h AS (SELECT doc_id, min(hits) AS hits
           FROM (SELECT doc_id, (strlen(coalesce(contents, '')) - strlen(replace(coalesce(contents, ''), 'the', ''))) // strlen('the') AS hits
                 FROM articles)
           GROUP BY doc_id HAVING count(*) = 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY hits DESC, doc_id) AS INTEGER) AS rank, doc_id,
         title || '[' || CAST(doc_id AS VARCHAR) || ']' AS label, CAST(hits AS BIGINT) AS hits
  FROM t JOIN h USING (doc_id))
WHERE rank <= 10
