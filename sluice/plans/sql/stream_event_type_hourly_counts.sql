-- Distinct event documents per hour of their timestamp and normalised type.
WITH d AS (SELECT DISTINCT _id, date_trunc('hour', CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) AS window_start, lower(trim(event_type)) AS event_type FROM event_docs)
SELECT window_start, event_type, count(*) AS docs FROM d WHERE window_start IS NOT NULL GROUP BY 1, 2
