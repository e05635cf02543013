-- Delivery of each campaign per day, in total, and of all campaigns together.
WITH events AS (
  SELECT display_id, CAST(make_timestamp(("timestamp" + 1465876799998) * 1000) AS DATE) AS day, uuid
  FROM display_events QUALIFY row_number() OVER (PARTITION BY display_id ORDER BY "timestamp", uuid) = 1
),
shown AS (
  SELECT p.*, e.day, e.uuid
  FROM (SELECT display_id, ad_id, max(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS clicked FROM clicks_train GROUP BY display_id, ad_id) AS p
  LEFT JOIN events AS e USING (display_id)
),
in_campaigns AS (
  SELECT s.*, c.campaign_id FROM shown AS s LEFT JOIN (SELECT DISTINCT ad_id, campaign_id FROM promoted_content) AS c USING (ad_id)
),
counted AS (
  SELECT 'day' AS level, campaign_id, day, count(*) AS impressions, count(DISTINCT uuid) AS viewers, sum(clicked) AS clicks
  FROM in_campaigns GROUP BY campaign_id, day
  UNION ALL
  SELECT 'campaign', campaign_id, NULL, count(*), count(DISTINCT uuid), sum(clicked) FROM in_campaigns GROUP BY campaign_id
  UNION ALL
  SELECT 'total', NULL, NULL, count(*), count(DISTINCT uuid), COALESCE(sum(clicked), 0) FROM shown
)
SELECT level, campaign_id, day, impressions, viewers, CAST(clicks AS BIGINT) AS clicks, clicks / impressions AS click_rate FROM counted
