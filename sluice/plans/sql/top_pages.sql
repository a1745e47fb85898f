-- The twenty pages visited in the most sessions.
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
),
p AS (SELECT DISTINCT session_id, page FROM sessions, unnest(CASE WHEN json_valid(pages_visited) AND json_type(pages_visited) = 'ARRAY' THEN list_transform(list_filter(json_extract(pages_visited, '$[*]'), lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$')) ELSE []::VARCHAR[] END) AS u(page)),
c AS (SELECT page, count(*) AS sessions FROM p GROUP BY page)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, page) AS INTEGER) AS rank, page, sessions
FROM c ORDER BY sessions DESC, page LIMIT 20
