-- Every impression with its 0-based position in display, ad, click order (NULL last).
SELECT row_number() OVER (ORDER BY display_id, ad_id, clicked NULLS LAST) - 1 AS "index", display_id, ad_id, clicked
FROM clicks_train
