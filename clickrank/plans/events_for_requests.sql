-- Display events of the displays named in the ranking requests.
SELECT * FROM display_events WHERE display_id IN (SELECT display_id FROM sample_submission)
