-- Hit rate and mean reciprocal rank of the clicked ad on held-out displays (display_id divisible by 5), the model fitted on clicked impressions of the other displays.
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
  SELECT display_id, ad_id, clicked,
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
, train AS (SELECT * FROM accepted WHERE display_id % 5 <> 0 AND clicked = 1)
,
stats AS (
  SELECT ad_id, count(*) * 1 AS n,
         sum(x_dow) * 1 AS s0, sum(x_state) * 1 AS s1, sum(x_platform) * 1 AS s2, sum(x_month) * 1 AS s3
  FROM train GROUP BY ad_id
),
model AS (
  SELECT ad_id, CAST(n AS BIGINT) AS class_count,
         [CAST(s0 AS DOUBLE), CAST(s1 AS DOUBLE), CAST(s2 AS DOUBLE), CAST(s3 AS DOUBLE)] AS feature_sums,
         ln(n) - ln((SELECT CAST(sum(n) AS DOUBLE) FROM stats)) AS log_prior,
         [ln(s0 + 1) - ln(s0 + s1 + s2 + s3 + 4), ln(s1 + 1) - ln(s0 + s1 + s2 + s3 + 4),
          ln(s2 + 1) - ln(s0 + s1 + s2 + s3 + 4), ln(s3 + 1) - ln(s0 + s1 + s2 + s3 + 4)] AS log_theta
  FROM stats
)
, held AS (
  SELECT display_id, list_sort(list(DISTINCT ad_id)) AS cands,
         list(DISTINCT ad_id) FILTER (WHERE clicked = 1) AS clicked_ads
  FROM clicks_train WHERE display_id % 5 = 0
  GROUP BY display_id
  HAVING len(list(DISTINCT ad_id) FILTER (WHERE clicked = 1)) = 1
),
first_event AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY display_id
                                   ORDER BY "timestamp" NULLS FIRST, platform NULLS FIRST, geo_location NULLS FIRST) AS r
    FROM display_events AS e WHERE display_id % 5 = 0
  ) AS f WHERE r = 1
),
ctx AS (
  SELECT e.display_id,
         CAST(dayofweek(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS DOUBLE) AS x_dow,
         CAST(COALESCE(c."index", 0) AS DOUBLE) AS x_state,
         CASE WHEN e.platform IS NULL THEN 0.0
              WHEN e.platform = '\N' THEN 4.0
              WHEN regexp_matches(e.platform, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(trim(e.platform, ' \t\n\r\f') AS DOUBLE) END AS x_platform,
         CAST(month(make_timestamp((e."timestamp" + 1465876799998) * 1000)) AS DOUBLE) AS x_month
  FROM first_event AS e
  LEFT JOIN country_dictionary AS c ON split_part(e.geo_location, '>', 1) = c.state
),
cands AS (
  SELECT h.display_id, h.clicked_ads[1] AS clicked_ad, c.x_dow, c.x_state, c.x_platform, c.x_month, u.ad, u.position
  FROM held AS h JOIN ctx AS c USING (display_id),
       LATERAL (SELECT unnest(h.cands) AS ad, generate_subscripts(h.cands, 1) - 1 AS position) AS u
),
scored AS (
  SELECT c.*, m.ad_id IS NOT NULL AS known,
         m.log_prior + c.x_dow * m.log_theta[1] + c.x_state * m.log_theta[2]
           + c.x_platform * m.log_theta[3] + c.x_month * m.log_theta[4] AS log_score
  FROM cands AS c LEFT JOIN model AS m ON m.ad_id = c.ad
),
ranked AS (
  SELECT display_id, clicked_ad,
         list(ad ORDER BY
           CASE WHEN known AND log_score IS NOT NULL THEN 0 ELSE 1 END,
           CASE WHEN known AND log_score IS NOT NULL THEN -round(log_score, 9) ELSE 0 END,
           CASE WHEN known AND log_score IS NOT NULL THEN ad ELSE 0 END,
           position) AS ranking
  FROM scored GROUP BY display_id, clicked_ad
)
SELECT CAST(count(*) AS BIGINT) AS displays,
       CAST(sum(CASE WHEN list_position(ranking, clicked_ad) = 1 THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       sum(CASE WHEN list_position(ranking, clicked_ad) = 1 THEN 1 ELSE 0 END) / count(*) AS hit_rate,
       avg(1.0 / list_position(ranking, clicked_ad)) AS mrr
FROM ranked
