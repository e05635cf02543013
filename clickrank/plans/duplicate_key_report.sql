-- Non-NULL key values that occur in two or more rows of a table joined on them.
SELECT 'display_events' AS table_name, 'display_id' AS key_column, display_id AS key_value, count(*) AS occurrences
FROM display_events WHERE display_id IS NOT NULL GROUP BY display_id HAVING count(*) > 1
UNION ALL
SELECT 'promoted_content', 'ad_id', ad_id, count(*)
FROM promoted_content WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1
UNION ALL
SELECT 'documents_meta', 'document_id', document_id, count(*)
FROM documents_meta WHERE document_id IS NOT NULL GROUP BY document_id HAVING count(*) > 1
UNION ALL
SELECT 'sample_submission', 'display_id', display_id, count(*)
FROM sample_submission WHERE display_id IS NOT NULL GROUP BY display_id HAVING count(*) > 1
