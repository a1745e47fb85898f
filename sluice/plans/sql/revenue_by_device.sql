-- Revenue by the device of the session that the buyer had started last.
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
kept_e AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC, _id DESC) AS rn
        FROM event_docs WHERE timestamp > '1970-01-01' AND event_id IS NOT NULL
    ) WHERE rn = 1
),
events AS (
    SELECT event_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS timestamp, event_type, coalesce(details, 'null') AS details FROM kept_e
),
p AS (
    SELECT event_id, timestamp AS at,
        CASE WHEN json_valid(details) AND json_type(details, '$.user_id') = 'VARCHAR' THEN json_extract_string(details, '$.user_id') END AS user_id,
        CASE WHEN json_valid(details) AND json_type(details, '$.currency') = 'VARCHAR' THEN json_extract_string(details, '$.currency') END AS currency,
        CASE WHEN json_valid(details) AND json_type(details, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(json_extract(details, '$.amount') AS DOUBLE) END AS amount
    FROM events WHERE lower(trim(event_type)) = 'purchase' AND timestamp IS NOT NULL
),
b AS (
    SELECT p.event_id, any_value(p.currency) AS currency, any_value(p.amount) AS amount,
        max(struct_pack(t := s.start_time, i := s.session_id, d := s.device)) FILTER (s.session_id IS NOT NULL) AS s
    FROM p LEFT JOIN sessions s ON s.user_id = p.user_id AND s.start_time <= p.at
    WHERE p.amount IS NOT NULL GROUP BY 1
)
SELECT CASE WHEN json_valid(s.d) AND json_type(s.d) = 'OBJECT' AND json_type(s.d, '$.type') = 'VARCHAR'
            THEN json_extract_string(s.d, '$.type') END AS device_type,
    currency, count(*) AS purchases, sum(amount) AS revenue
FROM b GROUP BY 1, 2
