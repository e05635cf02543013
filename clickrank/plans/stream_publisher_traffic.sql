WITH publishers AS (SELECT DISTINCT document_id, publisher_id FROM documents_meta WHERE publisher_id IS NOT NULL)
SELECT p.publisher_id,
       make_timestamp(((1465876799998 + v."timestamp") // 3600000) * 3600000000) AS hour_start,
       count(*) AS page_views,
       count(DISTINCT v.uuid) AS viewers
FROM page_views_sample AS v
LEFT JOIN publishers AS p USING (document_id)
GROUP BY ALL
