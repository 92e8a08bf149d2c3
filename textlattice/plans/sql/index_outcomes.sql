-- Documents with an accepted response (success) and those without (fail).
WITH r AS (SELECT doc_id, coalesce((CASE WHEN status_code BETWEEN 200 AND 299 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' AND coalesce(TRY_CAST(json_extract(body, '$._shards.successful') AS DOUBLE) >= 1, false) AND coalesce(TRY_CAST(json_extract(body, '$._shards.failed') AS DOUBLE) = 0, false) ELSE false END), false) AS ok FROM index_responses),
     d AS (SELECT doc_id, bool_or(ok) AS ok FROM r GROUP BY doc_id)
SELECT count(*) FILTER (WHERE ok) AS success, count(*) FILTER (WHERE NOT ok) AS fail FROM d
