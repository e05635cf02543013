-- Click-through rates overall, per ad (shrunk toward the overall rate with a
-- weight of 10 impressions) and per ad, country and platform (shrunk toward the
-- ad's smoothed rate).  An impression is a distinct (display, ad) pair, clicked
-- when any copy is; pairs with only NULL outcomes are left out.  Country and
-- platform come from the display's earliest event row.
WITH pairs AS (
  SELECT display_id, ad_id, max(clicked) AS clicked
  FROM clicks_train
  GROUP BY display_id, ad_id
  HAVING max(clicked) IS NOT NULL
),
first_event AS (
  SELECT display_id, split_part(geo_location, '>', 1) AS country, platform
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY display_id
      ORDER BY "timestamp" NULLS FIRST, platform NULLS FIRST, geo_location NULLS FIRST
    ) AS r
    FROM display_events
  ) AS e
  WHERE r = 1
),
shown AS (
  SELECT p.ad_id, e.country, e.platform, CASE WHEN p.clicked > 0 THEN 1 ELSE 0 END AS click
  FROM pairs AS p LEFT JOIN first_event AS e ON e.display_id = p.display_id
),
overall AS (
  SELECT CAST(count(*) AS BIGINT) AS impressions, CAST(coalesce(sum(click), 0) AS BIGINT) AS clicks FROM shown
),
ads AS (
  SELECT s.ad_id, CAST(count(*) AS BIGINT) AS impressions, CAST(sum(s.click) AS BIGINT) AS clicks
  FROM shown AS s GROUP BY s.ad_id
),
ad_rates AS (
  SELECT a.ad_id, a.impressions, a.clicks,
         (a.clicks + 10.0 * CASE WHEN o.impressions > 0 THEN CAST(o.clicks AS DOUBLE) / o.impressions ELSE 0.0 END)
           / (a.impressions + 10.0) AS smoothed_rate
  FROM ads AS a CROSS JOIN overall AS o
),
segments AS (
  SELECT ad_id, country, platform, CAST(count(*) AS BIGINT) AS impressions, CAST(sum(click) AS BIGINT) AS clicks
  FROM shown GROUP BY ad_id, country, platform
)
SELECT 'all' AS level, CAST(NULL AS BIGINT) AS ad_id, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS platform,
       impressions, clicks,
       CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions END AS click_rate,
       CASE WHEN impressions > 0 THEN CAST(clicks AS DOUBLE) / impressions END AS smoothed_rate
FROM overall
UNION ALL
SELECT 'ad', ad_id, NULL, NULL, impressions, clicks, CAST(clicks AS DOUBLE) / impressions, smoothed_rate
FROM ad_rates
UNION ALL
SELECT 'ad_country_platform', s.ad_id, s.country, s.platform, s.impressions, s.clicks,
       CAST(s.clicks AS DOUBLE) / s.impressions,
       (s.clicks + 10.0 * a.smoothed_rate) / (s.impressions + 10.0)
FROM segments AS s JOIN ad_rates AS a ON a.ad_id = s.ad_id
