-- Distinct ad ids of the wide training table.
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
), impressions AS (SELECT display_id, ad_id, clicked FROM clicks_train),
wide AS (
SELECT c.display_id, c.ad_id, c.clicked, e.platform,
       CAST(dayofweek(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS INTEGER) AS dow,
       CAST(month(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS INTEGER) AS month,
       e."timestamp" AS ts,
       co."index" AS state, pr."index" AS province,
       split_part(e.geo_location, '>', 3) AS addr,
       p.advertiser_id AS advertiser,
       tl.topics, cl.categories,
       dmp.source_id, dmp.publisher_id,
       dmc.source_id AS ad_source_id, dmc.publisher_id AS ad_publisher_id,
       twc.topics AS ad_topics, cwc.categories AS ad_categories
FROM impressions AS c
LEFT JOIN display_events AS e ON c.display_id = e.display_id
LEFT JOIN promoted_content AS p ON p.ad_id = c.ad_id
LEFT JOIN topic_lists AS tl ON tl.document_id = e.document_id
LEFT JOIN category_lists AS cl ON cl.document_id = e.document_id
LEFT JOIN country_dictionary AS co ON split_part(e.geo_location, '>', 1) = co.state
LEFT JOIN province_dictionary AS pr ON split_part(e.geo_location, '>', 2) = pr.province
LEFT JOIN documents_meta AS dmp ON dmp.document_id = e.document_id
LEFT JOIN documents_meta AS dmc ON dmc.document_id = p.document_id
LEFT JOIN topic_lists AS twc ON twc.document_id = p.document_id
LEFT JOIN category_lists AS cwc ON cwc.document_id = p.document_id
),
features AS (
  SELECT display_id, ad_id, clicked, platform AS raw_platform,
         COALESCE(CAST(dow AS DOUBLE), 0.0) AS x_dow,
         COALESCE(CAST(state AS DOUBLE), 0.0) AS x_state,
         CASE WHEN platform IS NULL THEN 0.0
              WHEN platform = '\N' THEN 4.0
              WHEN regexp_matches(platform, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(trim(platform, ' \t\n\r\f') AS DOUBLE) END AS x_platform,
         COALESCE(CAST(month AS DOUBLE), 0.0) AS x_month
  FROM wide
),
accepted AS (
  SELECT * FROM features
  WHERE ad_id IS NOT NULL AND x_platform IS NOT NULL
    AND x_dow >= 0 AND x_state >= 0 AND x_platform >= 0 AND x_month >= 0
)
SELECT DISTINCT ad_id FROM wide WHERE ad_id IS NOT NULL
