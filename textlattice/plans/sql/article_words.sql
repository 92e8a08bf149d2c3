-- One row per word occurrence of every articles record.
SELECT doc_id, unnest(regexp_extract_all(contents, '[^\r\n\t,./|()<>{} ''"]+')) AS word
FROM articles
