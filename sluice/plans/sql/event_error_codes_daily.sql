-- Daily error events and distinct users per error code.
WITH kept_e AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC, _id DESC) AS rn
        FROM event_docs WHERE timestamp > '1970-01-01' AND event_id IS NOT NULL
    ) WHERE rn = 1
),
events AS (
    SELECT event_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS timestamp, event_type, coalesce(details, 'null') AS details FROM kept_e
),
e AS (
    SELECT CAST(timestamp AS DATE) AS day,
        CASE WHEN json_valid(details) AND json_type(details, '$.code') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(CAST(json_extract(details, '$.code') AS DOUBLE) AS BIGINT) END AS code,
        CASE WHEN json_valid(details) AND json_type(details, '$.user_id') = 'VARCHAR' THEN json_extract_string(details, '$.user_id') END AS u
    FROM events WHERE lower(trim(event_type)) = 'error' AND timestamp IS NOT NULL
)
SELECT day, code, count(*) AS events, count(DISTINCT u) AS users FROM e GROUP BY day, code
