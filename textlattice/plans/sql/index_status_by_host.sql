-- Per host: distinct responses, accepted, rejected and timed-out ones.
WITH r AS (SELECT *, coalesce((CASE WHEN status_code BETWEEN 200 AND 299 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' AND coalesce(TRY_CAST(json_extract(body, '$._shards.successful') AS DOUBLE) >= 1, false) AND coalesce(TRY_CAST(json_extract(body, '$._shards.failed') AS DOUBLE) = 0, false) ELSE false END), false) AS ok FROM (SELECT DISTINCT * FROM index_responses))
SELECT host, count(*) AS responses, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE NOT ok AND status_code IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE status_code IS NULL) AS timeouts
FROM r GROUP BY host
