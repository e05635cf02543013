-- Impressions joined to every part of their context; unmatched impressions are dropped.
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
SELECT c.display_id, c.ad_id, c.clicked, e.platform,
       CAST(dayofweek(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS INTEGER) AS dow,
       CAST(month(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS INTEGER) AS month,
       e."timestamp" AS ts,
       co."index" AS state, pr."index" AS province,
       split_part(e.geo_location, '>', 3) AS addr,
       p.advertiser_id AS advertiser,
       tl.topics, cl.categories
FROM clicks_train AS c
JOIN display_events AS e ON c.display_id = e.display_id
JOIN promoted_content AS p ON p.ad_id = c.ad_id
JOIN topic_lists AS tl ON tl.document_id = e.document_id
JOIN category_lists AS cl ON cl.document_id = e.document_id
JOIN country_dictionary AS co ON split_part(e.geo_location, '>', 1) = co.state
JOIN province_dictionary AS pr ON split_part(e.geo_location, '>', 2) = pr.province
