-- The PUT request for every record: target URL and JSON body.
SELECT doc_id,
       'http://idx-a.search.invalid:9200/wikipedia/doc/' || CAST(doc_id AS VARCHAR) AS url,
       json_object('body', coalesce(contents, ''))::VARCHAR AS body
FROM articles
