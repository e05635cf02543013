-- Each ad with its promoted page's metadata and tag lists.
WITH topic_dictionary AS (
  SELECT topic_id, row_number() OVER (ORDER BY topic_id NULLS LAST) AS code
  FROM (SELECT DISTINCT topic_id FROM documents_topics) AS t
),
category_dictionary AS (
  SELECT category_id, row_number() OVER (ORDER BY category_id NULLS LAST) AS code
  FROM (SELECT DISTINCT category_id FROM documents_categories) AS c
),
topic_lists AS (
  SELECT dt.document_id, string_agg(CAST(d.code AS VARCHAR), ',' ORDER BY d.code) AS topics
  FROM documents_topics AS dt JOIN topic_dictionary AS d ON d.topic_id = dt.topic_id
  GROUP BY dt.document_id
),
category_lists AS (
  SELECT dc.document_id, string_agg(CAST(d.code AS VARCHAR), ',' ORDER BY d.code) AS categories
  FROM documents_categories AS dc JOIN category_dictionary AS d ON d.category_id = dc.category_id
  GROUP BY dc.document_id
),
country_dictionary AS (
  SELECT row_number() OVER (ORDER BY state NULLS LAST) AS "index", state
  FROM (SELECT DISTINCT split_part(geo_location, '>', 1) AS state FROM display_events) AS s
),
province_dictionary AS (
  SELECT row_number() OVER (ORDER BY province NULLS LAST) AS "index", province
  FROM (SELECT DISTINCT split_part(geo_location, '>', 2) AS province FROM display_events) AS p
)
SELECT p.ad_id, p.document_id, p.advertiser_id,
       m.source_id AS ad_source_id, m.publisher_id AS ad_publisher_id,
       t.topics AS ad_topics, c.categories AS ad_categories
FROM promoted_content AS p
LEFT JOIN documents_meta AS m ON m.document_id = p.document_id
LEFT JOIN topic_lists AS t ON t.document_id = p.document_id
LEFT JOIN category_lists AS c ON c.document_id = p.document_id
