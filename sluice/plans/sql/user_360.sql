-- One profile row per user across sessions, tickets, reviews and recommendations.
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
kept_t AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, _id DESC) AS rn
        FROM ticket_docs WHERE (created_at > '1970-01-01' OR updated_at > '1970-01-01') AND ticket_id IS NOT NULL
    ) WHERE rn = 1
),
tickets AS (
    SELECT ticket_id, user_id, status, issue_type, coalesce(messages, 'null') AS messages,
        CASE WHEN regexp_full_match(created_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(created_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS created_at, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(updated_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS updated_at FROM kept_t
),
kept_v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC, _id DESC) AS rn
        FROM review_docs WHERE submitted_at > '1970-01-01' AND review_id IS NOT NULL
    ) WHERE rn = 1
),
reviews AS (
    SELECT review_id, user_id, product_id, review_text, rating, moderation_status,
        coalesce(flags, 'null') AS flags, CASE WHEN regexp_full_match(submitted_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(submitted_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS submitted_at FROM kept_v
),
kept_r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC, _id DESC) AS rn
        FROM recommendation_docs WHERE last_updated > '1970-01-01' AND user_id IS NOT NULL
    ) WHERE rn = 1
),
recs AS (
    SELECT user_id, coalesce(recommended_products, 'null') AS recommended_products,
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(last_updated, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS last_updated FROM kept_r
),
u AS (
    SELECT user_id FROM sessions UNION SELECT user_id FROM tickets UNION SELECT user_id FROM reviews UNION SELECT user_id FROM recs
)
SELECT u.user_id,
    (SELECT count(*) FROM sessions s WHERE s.user_id = u.user_id) AS sessions,
    (SELECT count(*) FROM tickets t WHERE t.user_id = u.user_id) AS tickets,
    (SELECT count(*) FROM reviews r WHERE r.user_id = u.user_id) AS reviews,
    (SELECT CASE WHEN json_valid(recommended_products) AND json_type(recommended_products) = 'ARRAY'
                 THEN CAST(json_array_length(recommended_products) AS INTEGER) END FROM recs c WHERE c.user_id = u.user_id) AS recommended
FROM u WHERE u.user_id IS NOT NULL
