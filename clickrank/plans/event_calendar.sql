-- Day of week (0 Sunday) and month of origin plus the millisecond offset, in UTC.
SELECT display_id, "timestamp",
       make_timestamp(("timestamp" + 1465876799998) * 1000) AS event_time,
       CAST(dayofweek(make_timestamp(("timestamp" + 1465876799998) * 1000)) AS INTEGER) AS dow,
       CAST(month(make_timestamp(("timestamp" + 1465876799998) * 1000)) AS INTEGER) AS month
FROM display_events
