-- Visits: runs of a viewer's activity with pauses of at most 30 minutes.
WITH activity AS (
  SELECT uuid, "timestamp" AS t, 1 AS viewed, NULL AS display_id FROM page_views_sample
  UNION ALL
  SELECT uuid, "timestamp", 0, display_id FROM display_events
),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY uuid ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS starts FROM activity
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY uuid ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM marked
),
clicks AS (SELECT display_id, count(DISTINCT ad_id) AS n FROM clicks_train WHERE clicked = 1 GROUP BY display_id),
shown AS (SELECT DISTINCT uuid, visit, display_id FROM numbered WHERE display_id IS NOT NULL),
displays AS (
  SELECT uuid, visit, count(*) AS displays, COALESCE(sum(n), 0) AS clicks
  FROM shown LEFT JOIN clicks USING (display_id) GROUP BY uuid, visit
),
visits AS (
  SELECT uuid, visit, min(t) AS visit_start, max(t) AS visit_end, sum(viewed) AS page_views FROM numbered GROUP BY uuid, visit
)
SELECT uuid, visit_start, visit_end, CAST(page_views AS BIGINT) AS page_views,
       COALESCE(displays, 0) AS displays, CAST(COALESCE(clicks, 0) AS BIGINT) AS clicks
FROM visits LEFT JOIN displays USING (uuid, visit)
