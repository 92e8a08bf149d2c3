-- Number of cited ids with each in-degree.
SELECT cnt AS in_degree, count(*) AS pages
FROM (SELECT cited, count(*) AS cnt FROM cite_links WHERE cited IS NOT NULL GROUP BY cited)
GROUP BY cnt
