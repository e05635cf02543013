-- Distance between the values of training displays and of displays to be ranked, by feature.
WITH sides AS (
  SELECT DISTINCT 'training' AS side, display_id FROM clicks_train UNION ALL SELECT DISTINCT 'request', display_id FROM clicks_test
),
events AS (
  SELECT side, e.*, make_timestamp((e."timestamp" + 1465876799998) * 1000) AS seen FROM display_events AS e JOIN sides USING (display_id)
),
listed AS (
  SELECT side, 'platform' AS feature, platform AS value FROM events
  UNION ALL SELECT side, 'country', split_part(geo_location, '>', 1) FROM events
  UNION ALL SELECT side, 'dow', CAST(dayofweek(seen) AS VARCHAR) FROM events
  UNION ALL SELECT side, 'month', CAST(month(seen) AS VARCHAR) FROM events
  UNION ALL SELECT side, 'document_id', CAST(document_id AS VARCHAR) FROM events
  UNION ALL SELECT side, 'uuid', uuid FROM events
  UNION ALL SELECT 'training', 'ad_id', CAST(ad_id AS VARCHAR) FROM (SELECT DISTINCT display_id, ad_id FROM clicks_train)
  UNION ALL SELECT 'request', 'ad_id', CAST(ad_id AS VARCHAR) FROM (SELECT DISTINCT display_id, ad_id FROM clicks_test)
),
counts AS (
  SELECT feature, value, count(*) FILTER (side = 'training') AS t, count(*) FILTER (side = 'request') AS r FROM listed GROUP BY feature, value
),
totals AS (SELECT feature, sum(t) AS all_t, sum(r) AS all_r FROM counts GROUP BY feature)
SELECT feature, CAST(all_t AS BIGINT) AS training_rows, CAST(all_r AS BIGINT) AS request_rows,
       sum(abs(t / all_t - r / all_r)) / 2 AS distance,
       CAST(sum(CASE WHEN t = 0 THEN r ELSE 0 END) / all_r AS DOUBLE) AS unseen_share
FROM counts JOIN totals USING (feature) GROUP BY feature, all_t, all_r
