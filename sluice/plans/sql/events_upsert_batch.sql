-- Events replica after merging the batch inserted from 2026-03-01 into the table replicated from earlier documents.
WITH side AS (SELECT *, CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) < 1772323200 AS stored FROM event_docs),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stored, event_id ORDER BY timestamp DESC, _id DESC) AS rn
        FROM side WHERE timestamp > '1970-01-01' AND event_id IS NOT NULL
    ) WHERE rn = 1
),
fmt AS (
    SELECT stored, event_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS timestamp, event_type, coalesce(details, 'null') AS details FROM kept
)
SELECT event_id, timestamp, event_type, details FROM fmt
WHERE NOT stored OR event_id NOT IN (SELECT event_id FROM fmt WHERE NOT stored)
