-- Candidate ad ids of each request, split at runs of white space.
SELECT display_id, CAST(regexp_extract_all(ad_id, '\S+') AS BIGINT[]) AS candidates FROM sample_submission
