-- Moderation replica after a partial merge of the batch inserted from 2026-03-01: stored user, product and submission kept.
WITH side AS (SELECT *, CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) < 1772323200 AS stored FROM review_docs),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stored, review_id ORDER BY submitted_at DESC, _id DESC) AS rn
        FROM side WHERE submitted_at > '1970-01-01' AND review_id IS NOT NULL
    ) WHERE rn = 1
),
fmt AS (
    SELECT stored, review_id, user_id, product_id, review_text, rating, moderation_status,
        coalesce(flags, 'null') AS flags, CASE WHEN regexp_full_match(submitted_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(submitted_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS submitted_at FROM kept
),
s AS (SELECT * FROM fmt WHERE stored),
b AS (SELECT * FROM fmt WHERE NOT stored)
SELECT coalesce(s.review_id, b.review_id) AS review_id,
    CASE WHEN s.review_id IS NOT NULL THEN s.user_id ELSE b.user_id END AS user_id,
    CASE WHEN s.review_id IS NOT NULL THEN s.product_id ELSE b.product_id END AS product_id,
    CASE WHEN b.review_id IS NOT NULL THEN b.review_text ELSE s.review_text END AS review_text,
    CASE WHEN b.review_id IS NOT NULL THEN b.rating ELSE s.rating END AS rating,
    CASE WHEN b.review_id IS NOT NULL THEN b.moderation_status ELSE s.moderation_status END AS moderation_status,
    CASE WHEN b.review_id IS NOT NULL THEN b.flags ELSE s.flags END AS flags,
    CASE WHEN s.review_id IS NOT NULL THEN s.submitted_at ELSE b.submitted_at END AS submitted_at
FROM s FULL OUTER JOIN b ON s.review_id = b.review_id
