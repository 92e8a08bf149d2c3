-- Corpus frequency of every word.
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(contents, '[^\r\n\t,./|()<>{} ''"]+')) AS word FROM articles)
GROUP BY word
