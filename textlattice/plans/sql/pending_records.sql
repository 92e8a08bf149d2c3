-- Distinct article records whose id has no accepted response.
SELECT DISTINCT doc_id, contents FROM articles
WHERE doc_id NOT IN (SELECT doc_id FROM index_responses WHERE coalesce((CASE WHEN status_code BETWEEN 200 AND 299 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' AND coalesce(TRY_CAST(json_extract(body, '$._shards.successful') AS DOUBLE) >= 1, false) AND coalesce(TRY_CAST(json_extract(body, '$._shards.failed') AS DOUBLE) = 0, false) ELSE false END), false))
