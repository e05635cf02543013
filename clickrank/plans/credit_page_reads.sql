WITH pairs AS (
  SELECT display_id, ad_id, max(CASE WHEN clicked = 1 THEN 1 ELSE 0 END) AS clicked
  FROM (SELECT display_id, ad_id, clicked FROM clicks_train UNION ALL SELECT display_id, ad_id, NULL FROM clicks_test)
  GROUP BY ALL
),
events AS (
  SELECT display_id, uuid, "timestamp" AS t FROM display_events
  QUALIFY row_number() OVER (PARTITION BY display_id ORDER BY "timestamp", uuid) = 1
),
pages AS (SELECT DISTINCT ad_id, document_id FROM promoted_content),
reads AS (SELECT DISTINCT uuid, document_id, "timestamp" FROM page_views_sample WHERE document_id IN (SELECT document_id FROM pages)),
contacts AS (SELECT e.uuid, p.document_id, e.t, c.clicked, c.display_id, c.ad_id FROM pairs AS c JOIN events AS e USING (display_id) JOIN pages AS p USING (ad_id))
SELECT r.uuid, r.document_id, r."timestamp",
       CASE c.clicked WHEN 1 THEN 'click' WHEN 0 THEN 'show' ELSE 'none' END AS contact, c.display_id, c.ad_id
FROM reads AS r
LEFT JOIN contacts AS c ON c.uuid = r.uuid AND c.document_id = r.document_id AND c.t < r."timestamp"
QUALIFY row_number() OVER (PARTITION BY r.uuid, r.document_id, r."timestamp" ORDER BY c.clicked DESC, c.t DESC, c.display_id, c.ad_id) = 1
