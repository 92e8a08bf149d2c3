-- Non-overlapping matches of 'the' in every record (NULL text has 0).
SELECT doc_id,
       CAST((strlen(coalesce(contents, '')) - strlen(replace(coalesce(contents, ''), 'the', ''))) // strlen('the') AS BIGINT) AS hits
FROM articles
