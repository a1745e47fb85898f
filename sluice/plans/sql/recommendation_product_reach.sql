-- Per product, users currently recommended it.
WITH kept_r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_updated DESC, _id DESC) AS rn
        FROM recommendation_docs WHERE last_updated > '1970-01-01' AND user_id IS NOT NULL
    ) WHERE rn = 1
),
recs AS (
    SELECT user_id, coalesce(recommended_products, 'null') AS recommended_products,
        CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(last_updated, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS last_updated FROM kept_r
),
rp AS (
    SELECT DISTINCT user_id, product_id FROM (
        SELECT user_id, CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$')
                             WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.sku') = 'VARCHAR' THEN json_extract_string(x, '$.sku') END AS product_id
        FROM recs, unnest(CASE WHEN json_valid(recommended_products) AND json_type(recommended_products) = 'ARRAY'
                               THEN json_extract(recommended_products, '$[*]') ELSE []::JSON[] END) AS u(x)
    ) WHERE product_id IS NOT NULL
)
SELECT product_id, count(*) AS users FROM rp GROUP BY product_id
