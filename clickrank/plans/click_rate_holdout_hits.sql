-- Hit rate and mean reciprocal rank of the clicked ad on held-out displays
-- (display_id divisible by 5, exactly one distinct clicked ad, an event) when
-- candidates are ranked by smoothed click rate learnt on the other displays
-- (weight 10 toward the overall rate; unseen ads get the overall rate),
-- compared at 12 decimals, ties to the lower ad id.
WITH train_pairs AS (
  SELECT display_id, ad_id, max(clicked) AS clicked
  FROM clicks_train WHERE display_id % 5 <> 0
  GROUP BY display_id, ad_id
  HAVING max(clicked) IS NOT NULL
),
per_ad AS (
  SELECT ad_id, count(*) AS n, sum(CASE WHEN clicked > 0 THEN 1 ELSE 0 END) AS c
  FROM train_pairs GROUP BY ad_id
),
overall AS (
  SELECT CASE WHEN coalesce(sum(n), 0) > 0 THEN CAST(sum(c) AS DOUBLE) / sum(n) ELSE 0.0 END AS p FROM per_ad
),
rates AS (
  SELECT a.ad_id, (a.c + 10.0 * o.p) / (a.n + 10.0) AS rate FROM per_ad AS a CROSS JOIN overall AS o
),
held AS (
  SELECT display_id, list(DISTINCT ad_id) FILTER (WHERE clicked = 1) AS clicked_ads
  FROM clicks_train WHERE display_id % 5 = 0
  GROUP BY display_id
  HAVING len(list(DISTINCT ad_id) FILTER (WHERE clicked = 1)) = 1
),
judged AS (
  SELECT h.display_id, h.clicked_ads[1] AS clicked_ad FROM held AS h
  WHERE EXISTS (SELECT 1 FROM display_events AS e WHERE e.display_id = h.display_id)
),
scored AS (
  SELECT c.display_id, c.ad_id, round(coalesce(r.rate, o.p), 12) AS rate
  FROM (SELECT DISTINCT display_id, ad_id FROM clicks_train WHERE display_id % 5 = 0) AS c
  JOIN judged AS j ON j.display_id = c.display_id
  LEFT JOIN rates AS r ON r.ad_id = c.ad_id
  CROSS JOIN overall AS o
),
positions AS (
  SELECT j.display_id,
         1 + sum(CASE WHEN s.rate > k.rate OR (s.rate = k.rate AND s.ad_id < k.ad_id) THEN 1 ELSE 0 END) AS pos
  FROM judged AS j
  JOIN scored AS k ON k.display_id = j.display_id AND k.ad_id = j.clicked_ad
  JOIN scored AS s ON s.display_id = j.display_id
  GROUP BY j.display_id
)
SELECT CAST(count(*) AS BIGINT) AS displays,
       CAST(coalesce(sum(CASE WHEN pos = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS hits,
       sum(CASE WHEN pos = 1 THEN 1 ELSE 0 END) / count(*) AS hit_rate,
       avg(1.0 / pos) AS mrr
FROM positions
