-- In-degree of every cited value; links without a target form one NULL group.
SELECT cited, count(*) AS cnt FROM cite_links GROUP BY cited
