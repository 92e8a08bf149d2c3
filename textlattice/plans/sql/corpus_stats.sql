-- Total word occurrences and number of distinct words.
SELECT CAST(count(*) AS BIGINT) AS total_words, CAST(count(DISTINCT word) AS BIGINT) AS distinct_words
FROM (SELECT unnest(regexp_extract_all(contents, '[^\r\n\t,./|()<>{} ''"]+')) AS word FROM articles)
