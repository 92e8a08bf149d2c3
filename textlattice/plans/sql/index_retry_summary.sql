-- Distinct responses per attempt number and status.
SELECT attempt, status_code, count(*) AS responses
FROM (SELECT DISTINCT * FROM index_responses)
GROUP BY attempt, status_code
