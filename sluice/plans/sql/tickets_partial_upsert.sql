-- Tickets replica after a partial merge of the batch inserted from 2026-03-01: stored user and creation time kept.
WITH side AS (SELECT *, CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) < 1772323200 AS stored FROM ticket_docs),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stored, ticket_id ORDER BY updated_at DESC NULLS LAST, _id DESC) AS rn
        FROM side WHERE (created_at > '1970-01-01' OR updated_at > '1970-01-01') AND ticket_id IS NOT NULL
    ) WHERE rn = 1
),
fmt AS (
    SELECT stored, ticket_id, user_id, status, issue_type, coalesce(messages, 'null') AS messages,
        CASE WHEN regexp_full_match(created_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(created_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS created_at, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(updated_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS updated_at FROM kept
),
s AS (SELECT * FROM fmt WHERE stored),
b AS (SELECT * FROM fmt WHERE NOT stored)
SELECT coalesce(s.ticket_id, b.ticket_id) AS ticket_id,
    CASE WHEN s.ticket_id IS NOT NULL THEN s.user_id ELSE b.user_id END AS user_id,
    CASE WHEN b.ticket_id IS NOT NULL THEN b.status ELSE s.status END AS status,
    CASE WHEN b.ticket_id IS NOT NULL THEN b.issue_type ELSE s.issue_type END AS issue_type,
    CASE WHEN b.ticket_id IS NOT NULL THEN b.messages ELSE s.messages END AS messages,
    CASE WHEN s.ticket_id IS NOT NULL THEN s.created_at ELSE b.created_at END AS created_at,
    CASE WHEN b.ticket_id IS NOT NULL THEN b.updated_at ELSE s.updated_at END AS updated_at
FROM s FULL OUTER JOIN b ON s.ticket_id = b.ticket_id
