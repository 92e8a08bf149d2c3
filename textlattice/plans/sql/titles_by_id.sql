-- Title rows keyed by page id.
SELECT doc_id, title FROM page_titles
