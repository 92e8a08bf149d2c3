-- Text lines of every record, split at CRLF, CR and LF, with 0-based line numbers.
SELECT doc_id, CAST(i - 1 AS INTEGER) AS line_no, parts[i] AS line
FROM (SELECT doc_id, parts, unnest(range(1, len(parts) + 1)) AS i
      FROM (SELECT doc_id, string_split_regex(contents, '\r\n|\r|\n') AS parts
            FROM articles WHERE contents IS NOT NULL))
