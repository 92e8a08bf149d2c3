-- Every text line containing 'the', one row per occurrence.
SELECT line, CAST(1 AS BIGINT) AS cnt
FROM (SELECT unnest(string_split_regex(contents, '\r\n|\r|\n')) AS line
      FROM articles WHERE contents IS NOT NULL)
WHERE contains(line, 'the')
