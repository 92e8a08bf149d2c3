-- The ten most frequent words, ties by word.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
  FROM (SELECT word, count(*) AS cnt
        FROM (SELECT unnest(regexp_extract_all(contents, '[^\r\n\t,./|()<>{} ''"]+')) AS word FROM articles)
        GROUP BY word))
WHERE rank <= 10
