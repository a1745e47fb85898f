-- Recommendations replica after merging the batch inserted from 2026-03-01 into the earlier table.
WITH side AS (SELECT *, CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) < 1772323200 AS stored FROM recommendation_docs),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY stored, user_id ORDER BY last_updated DESC, _id DESC) AS rn
        FROM side WHERE last_updated > '1970-01-01' AND user_id IS NOT NULL
    ) WHERE rn = 1
),
fmt AS (
    SELECT stored, user_id, coalesce(recommended_products, 'null') AS recommended_products,
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(last_updated, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS last_updated FROM kept
)
SELECT user_id, recommended_products, last_updated FROM fmt
WHERE NOT stored OR user_id NOT IN (SELECT user_id FROM fmt WHERE NOT stored)
