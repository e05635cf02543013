-- Training impressions by the first part the inner-joined training table finds missing.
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
, per_display AS (
  SELECT e.display_id,
         bool_or(t.document_id IS NOT NULL) AS has_topics,
         bool_or(c.document_id IS NOT NULL) AS has_categories,
         bool_or(split_part(e.geo_location, '>', 1) IS NOT NULL) AS has_country,
         bool_or(split_part(e.geo_location, '>', 2) IS NOT NULL) AS has_region
  FROM display_events AS e
  LEFT JOIN topic_lists AS t ON t.document_id = e.document_id
  LEFT JOIN category_lists AS c ON c.document_id = e.document_id
  GROUP BY e.display_id
),
reasons AS (
  SELECT CASE WHEN d.display_id IS NULL THEN 'no_event'
              WHEN NOT EXISTS (SELECT 1 FROM promoted_content AS p WHERE p.ad_id = k.ad_id) THEN 'no_ad'
              WHEN NOT d.has_topics THEN 'no_topics'
              WHEN NOT d.has_categories THEN 'no_categories'
              WHEN NOT d.has_country THEN 'no_country'
              WHEN NOT d.has_region THEN 'no_region'
              ELSE 'matched' END AS reason
  FROM clicks_train AS k LEFT JOIN per_display AS d ON d.display_id = k.display_id
)
SELECT reason, CAST(count(*) AS BIGINT) AS impressions FROM reasons GROUP BY reason
