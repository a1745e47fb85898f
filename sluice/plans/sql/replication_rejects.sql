-- Passing documents without a business key, and sessions whose newest version has no user.
WITH kept_s AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY start_time DESC, _id DESC) AS rn
        FROM session_docs WHERE start_time > '1970-01-01' AND session_id IS NOT NULL
    ) WHERE rn = 1
),
sessions AS (
    SELECT session_id, user_id, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(start_time, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS start_time, CASE WHEN regexp_full_match(end_time, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(end_time, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS end_time,
        coalesce(pages_visited, 'null') AS pages_visited, coalesce(device, 'null') AS device,
        coalesce(actions, 'null') AS actions
    FROM kept_s WHERE user_id IS NOT NULL
)
SELECT 'sessions' AS collection, _id, 'missing_key' AS reason FROM session_docs WHERE start_time > '1970-01-01' AND session_id IS NULL
UNION ALL SELECT 'events', _id, 'missing_key' FROM event_docs WHERE timestamp > '1970-01-01' AND event_id IS NULL
UNION ALL SELECT 'tickets', _id, 'missing_key' FROM ticket_docs WHERE (created_at > '1970-01-01' OR updated_at > '1970-01-01') AND ticket_id IS NULL
UNION ALL SELECT 'recommendations', _id, 'missing_key' FROM recommendation_docs WHERE last_updated > '1970-01-01' AND user_id IS NULL
UNION ALL SELECT 'reviews', _id, 'missing_key' FROM review_docs WHERE submitted_at > '1970-01-01' AND review_id IS NULL
UNION ALL SELECT 'sessions', _id, 'missing_user_id' FROM kept_s WHERE user_id IS NULL
