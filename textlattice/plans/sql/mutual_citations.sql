-- Pairs of pages citing each other (page_a < page_b), with the link rows each way.
WITH p AS (SELECT citing, cited, count(*) AS n FROM cite_links
           WHERE cited IS NOT NULL AND citing <> cited GROUP BY citing, cited)
SELECT f.citing AS page_a, f.cited AS page_b, f.n AS links_ab, b.n AS links_ba
FROM p f JOIN p b ON f.citing = b.cited AND f.cited = b.citing
WHERE f.citing < f.cited
