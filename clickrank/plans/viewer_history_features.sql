WITH pairs AS (
  SELECT display_id, ad_id, max(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS clicked
  FROM (SELECT display_id, ad_id, clicked FROM clicks_train UNION ALL SELECT display_id, ad_id, NULL FROM clicks_test)
  GROUP BY ALL
),
events AS (
  SELECT display_id, uuid, "timestamp" AS t FROM display_events
  QUALIFY row_number() OVER (PARTITION BY display_id ORDER BY "timestamp", uuid) = 1
),
shown AS (SELECT p.*, e.uuid, e.t FROM pairs AS p LEFT JOIN events AS e USING (display_id)),
moments AS (SELECT DISTINCT uuid, t FROM shown WHERE uuid IS NOT NULL),
reads AS (
  SELECT m.uuid, m.t, count(v.uuid) AS n FROM moments AS m
  LEFT JOIN page_views_sample AS v ON v.uuid = m.uuid AND v."timestamp" < m.t GROUP BY ALL
),
clicks AS (
  SELECT m.uuid, m.t, count(s.uuid) AS n FROM moments AS m
  LEFT JOIN shown AS s ON s.uuid = m.uuid AND s.t < m.t AND s.clicked = 1 GROUP BY ALL
),
shows AS (
  SELECT s.display_id, s.ad_id, count(o.uuid) AS n FROM shown AS s
  LEFT JOIN shown AS o ON o.uuid = s.uuid AND o.ad_id = s.ad_id AND o.t < s.t GROUP BY ALL
),
seen AS (
  SELECT DISTINCT s.display_id, s.ad_id FROM shown AS s
  JOIN promoted_content AS p ON p.ad_id = s.ad_id
  JOIN page_views_sample AS v ON v.uuid = s.uuid AND v.document_id = p.document_id AND v."timestamp" < s.t
)
SELECT s.display_id, s.ad_id, s.uuid,
       r.n AS earlier_page_views,
       CASE WHEN s.uuid IS NOT NULL THEN h.n END AS earlier_shows,
       c.n AS earlier_clicks,
       CASE WHEN s.uuid IS NOT NULL THEN seen.display_id IS NOT NULL END AS ad_page_seen
FROM shown AS s
LEFT JOIN reads AS r ON r.uuid = s.uuid AND r.t = s.t
LEFT JOIN clicks AS c ON c.uuid = s.uuid AND c.t = s.t
LEFT JOIN shows AS h ON h.display_id = s.display_id AND h.ad_id = s.ad_id
LEFT JOIN seen ON seen.display_id = s.display_id AND seen.ad_id = s.ad_id
