-- The ten most frequent trigrams, ties by trigram.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY cnt DESC, trigram) AS INTEGER) AS rank, trigram, cnt
  FROM (SELECT trigram, count(*) AS cnt
        FROM (SELECT t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] AS trigram
              FROM (SELECT t, unnest(range(1, len(t) - 1)) AS i
                    FROM (SELECT regexp_extract_all(contents, '[^\r\n\t,./|()<>{} ''"]+') AS t FROM articles)
                    WHERE len(t) >= 3))
        GROUP BY trigram))
WHERE rank <= 10
