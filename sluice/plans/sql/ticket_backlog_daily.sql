-- Unresolved tickets at the end of each day of the span.
WITH v AS (
    SELECT ticket_id, _id, status, make_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000) AS ins
    FROM ticket_docs WHERE ticket_id IS NOT NULL
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-02-01', DATE '2026-04-01', INTERVAL 1 DAY) t(d)),
state AS (
    SELECT day, ticket_id, arg_max_null(status, _id) AS status FROM days JOIN v ON v.ins < day + INTERVAL 1 DAY GROUP BY day, ticket_id
)
SELECT d.day, count(s.ticket_id) FILTER (WHERE s.status IS NULL OR lower(trim(s.status)) NOT IN ('resolved', 'closed')) AS open_tickets
FROM days d LEFT JOIN state s ON s.day = d.day GROUP BY d.day
