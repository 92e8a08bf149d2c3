-- Words, trigrams and code points of every record.
SELECT doc_id, CAST(w AS BIGINT) AS words, CAST(greatest(w - 2, 0) AS BIGINT) AS trigrams,
       CAST(length(coalesce(contents, '')) AS BIGINT) AS chars
FROM (SELECT doc_id, contents, coalesce(len(regexp_extract_all(contents, '[^\r\n\t,./|()<>{} ''"]+')), 0) AS w FROM articles)
