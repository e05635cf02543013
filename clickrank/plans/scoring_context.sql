-- Six context columns of each requested display's events, NULL filled with 0.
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
SELECT e.display_id, COALESCE(e.platform, '0') AS platform,
       CAST(dayofweek(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS INTEGER) AS dow,
       CAST(month(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS INTEGER) AS month,
       COALESCE(c."index", 0) AS state, COALESCE(p."index", 0) AS province
FROM display_events AS e
LEFT JOIN country_dictionary AS c ON split_part(e.geo_location, '>', 1) = c.state
LEFT JOIN province_dictionary AS p ON split_part(e.geo_location, '>', 2) = p.province
WHERE e.display_id IN (SELECT display_id FROM sample_submission)
