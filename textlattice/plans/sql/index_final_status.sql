-- Per sent document: accepted, distinct responses and the status of the latest response.
WITH d AS (SELECT DISTINCT * FROM index_responses),
     r AS (SELECT *, coalesce((CASE WHEN status_code BETWEEN 200 AND 299 AND coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' AND coalesce(TRY_CAST(json_extract(body, '$._shards.successful') AS DOUBLE) >= 1, false) AND coalesce(TRY_CAST(json_extract(body, '$._shards.failed') AS DOUBLE) = 0, false) ELSE false END), false) AS ok,
                  row_number() OVER (PARTITION BY doc_id ORDER BY responded_at DESC, attempt DESC) AS latest
           FROM d)
SELECT doc_id, bool_or(ok) AS accepted, count(*) AS responses,
       max(CASE WHEN latest = 1 THEN status_code END) AS last_status
FROM r GROUP BY doc_id
