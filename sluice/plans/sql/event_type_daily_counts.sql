-- Daily replicated events per normalised event type.
WITH kept_e AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC, _id DESC) AS rn
        FROM event_docs WHERE timestamp > '1970-01-01' AND event_id IS NOT NULL
    ) WHERE rn = 1
),
events AS (
    SELECT event_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS timestamp, event_type, coalesce(details, 'null') AS details FROM kept_e
)
SELECT CAST(timestamp AS DATE) AS day, lower(trim(event_type)) AS event_type, count(*) AS events
FROM events WHERE timestamp IS NOT NULL GROUP BY 1, 2
