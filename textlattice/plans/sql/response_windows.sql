-- Accepted and rejected distinct responses per 10-minute window of response time.
WITH r AS (SELECT *, coalesce((CASE WHEN status_code BETWEEN 200 AND 299 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' AND coalesce(TRY_CAST(json_extract(body, '$._shards.successful') AS DOUBLE) >= 1, false) AND coalesce(TRY_CAST(json_extract(body, '$._shards.failed') AS DOUBLE) = 0, false) ELSE false END), false) AS ok FROM (SELECT DISTINCT * FROM index_responses))
SELECT to_timestamp(floor(epoch(responded_at) / 600) * 600) AS window_start,
       count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected
FROM r GROUP BY 1
