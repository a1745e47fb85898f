-- Daily purchases and revenue per currency.
WITH kept_e AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp DESC, _id DESC) AS rn
        FROM event_docs WHERE timestamp > '1970-01-01' AND event_id IS NOT NULL
    ) WHERE rn = 1
),
events AS (
    SELECT event_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS timestamp, event_type, coalesce(details, 'null') AS details FROM kept_e
),
p AS (
    SELECT CAST(timestamp AS DATE) AS day,
        CASE WHEN json_valid(details) AND json_type(details, '$.currency') = 'VARCHAR' THEN json_extract_string(details, '$.currency') END AS currency,
        CASE WHEN json_valid(details) AND json_type(details, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(json_extract(details, '$.amount') AS DOUBLE) END AS amount
    FROM events WHERE lower(trim(event_type)) = 'purchase' AND timestamp IS NOT NULL
)
SELECT day, currency, count(*) AS purchases, sum(amount) AS revenue FROM p WHERE amount IS NOT NULL GROUP BY 1, 2
