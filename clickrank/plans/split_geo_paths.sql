-- Country, region and area of each display event's geo path.
SELECT display_id, geo_location,
       split_part(geo_location, '>', 1) AS country,
       split_part(geo_location, '>', 2) AS region,
       split_part(geo_location, '>', 3) AS area
FROM display_events
