-- Newest passing recommendation document per user.
WITH kept_r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC, _id DESC) AS rn
        FROM recommendation_docs WHERE last_updated > '1970-01-01' AND user_id IS NOT NULL
    ) WHERE rn = 1
),
recs AS (
    SELECT user_id, coalesce(recommended_products, 'null') AS recommended_products,
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(last_updated, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS last_updated FROM kept_r
)
SELECT * FROM recs
