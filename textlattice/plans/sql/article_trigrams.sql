-- Every three consecutive words of every record, with the first word's 0-based position.
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] AS trigram
FROM (SELECT doc_id, t, unnest(range(1, len(t) - 1)) AS i
      FROM (SELECT doc_id, regexp_extract_all(contents, '[^\r\n\t,./|()<>{} ''"]+') AS t FROM articles)
      WHERE len(t) >= 3)
