-- Year, day of week (0 Sunday) and month with origin plus offset read as seconds.
SELECT display_id, "timestamp",
       CAST(year(make_timestamp(("timestamp" + 1465876799998) * 1000000)) AS INTEGER) AS year,
       CAST(dayofweek(make_timestamp(("timestamp" + 1465876799998) * 1000000)) AS INTEGER) AS dow,
       CAST(month(make_timestamp(("timestamp" + 1465876799998) * 1000000)) AS INTEGER) AS month
FROM display_events
