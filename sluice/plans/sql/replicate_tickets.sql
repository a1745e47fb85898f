-- Newest version of each ticket created or updated after the epoch cursor.
WITH kept_t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, _id DESC) AS rn
        FROM ticket_docs WHERE (created_at > '1970-01-01' OR updated_at > '1970-01-01') AND ticket_id IS NOT NULL
    ) WHERE rn = 1
),
tickets AS (
    SELECT ticket_id, user_id, status, issue_type, coalesce(messages, 'null') AS messages,
        CASE WHEN regexp_full_match(created_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(created_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS created_at, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(updated_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS updated_at FROM kept_t
)
SELECT * FROM tickets
