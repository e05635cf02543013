-- Cosine similarity of the tags of viewed and advertised pages.
WITH shown AS (SELECT display_id, ad_id FROM clicks_train UNION SELECT display_id, ad_id FROM clicks_test),
pairs AS (
  SELECT DISTINCT e.document_id, p.document_id AS ad_document_id
  FROM shown JOIN display_events AS e USING (display_id) JOIN promoted_content AS p USING (ad_id)
),
tags AS (
  SELECT 'topic' AS kind, document_id, CAST(topic_id AS VARCHAR) AS tag, max(confidence_level) AS w FROM documents_topics GROUP BY ALL
  UNION ALL
  SELECT 'category', document_id, CAST(category_id AS VARCHAR) AS tag, max(confidence_level) FROM documents_categories GROUP BY ALL
  UNION ALL
  SELECT 'entity', document_id, entity_id, max(confidence_level) FROM documents_entities GROUP BY ALL
),
lengths AS (SELECT kind, document_id, sum(w * w) AS n FROM tags GROUP BY ALL),
shared AS (
  SELECT a.kind, p.document_id, p.ad_document_id, sum(a.w * b.w) AS dot
  FROM pairs AS p JOIN tags AS a ON a.document_id = p.document_id
  JOIN tags AS b ON b.document_id = p.ad_document_id AND b.kind = a.kind AND b.tag = a.tag GROUP BY ALL
),
matches AS (
  SELECT p.document_id, p.ad_document_id, x.kind, CASE WHEN x.n * y.n > 0 THEN COALESCE(s.dot, 0) / sqrt(x.n * y.n) END AS m
  FROM pairs AS p JOIN lengths AS x ON x.document_id = p.document_id
  JOIN lengths AS y ON y.document_id = p.ad_document_id AND y.kind = x.kind
  LEFT JOIN shared AS s ON s.kind = x.kind AND s.document_id = p.document_id AND s.ad_document_id = p.ad_document_id
)
SELECT p.document_id, p.ad_document_id, max(m) FILTER (kind = 'topic') AS topic_match,
       max(m) FILTER (kind = 'category') AS category_match, max(m) FILTER (kind = 'entity') AS entity_match
FROM pairs AS p LEFT JOIN matches AS m ON m.document_id = p.document_id AND m.ad_document_id = p.ad_document_id
GROUP BY p.document_id, p.ad_document_id
