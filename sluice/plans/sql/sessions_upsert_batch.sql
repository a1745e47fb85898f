-- Sessions replica after merging the batch inserted from 2026-03-01 into the table replicated from earlier documents.
WITH side AS (SELECT *, CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) < 1772323200 AS stored FROM session_docs),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stored, session_id ORDER BY start_time DESC, _id DESC) AS rn
        FROM side WHERE start_time > '1970-01-01' AND session_id IS NOT NULL
    ) WHERE rn = 1 AND user_id IS NOT NULL
),
fmt AS (
    SELECT stored, session_id, user_id, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(start_time, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS start_time, CASE WHEN regexp_full_match(end_time, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(end_time, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS end_time,
        coalesce(pages_visited, 'null') AS pages_visited, coalesce(device, 'null') AS device,
        coalesce(actions, 'null') AS actions FROM kept
)
SELECT session_id, user_id, start_time, end_time, pages_visited, device, actions FROM fmt
WHERE NOT stored OR session_id NOT IN (SELECT session_id FROM fmt WHERE NOT stored)
