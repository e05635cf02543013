-- The first million impressions by display, ad and click (NULL last).
SELECT display_id, ad_id, clicked FROM clicks_train
ORDER BY display_id, ad_id, clicked NULLS LAST
LIMIT 1000000
