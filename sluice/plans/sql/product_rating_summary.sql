-- Per product, approved reviews and their mean valid rating.
WITH kept_v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC, _id DESC) AS rn
        FROM review_docs WHERE submitted_at > '1970-01-01' AND review_id IS NOT NULL
    ) WHERE rn = 1
),
reviews AS (
    SELECT review_id, user_id, product_id, review_text, rating, moderation_status,
        coalesce(flags, 'null') AS flags, CASE WHEN regexp_full_match(submitted_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(submitted_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS submitted_at FROM kept_v
)
SELECT product_id, count(*) AS reviews, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
    avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM reviews WHERE lower(trim(moderation_status)) = 'approved' GROUP BY product_id
