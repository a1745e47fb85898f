-- Per collection and business day, versions stored a day or more after their business time.
WITH t AS (
    SELECT 'sessions' AS collection, _id, CASE WHEN regexp_full_match(start_time, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(start_time, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS bt FROM session_docs
    UNION ALL SELECT 'events', _id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END FROM event_docs
    UNION ALL SELECT 'tickets', _id, coalesce(CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(updated_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(created_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END) FROM ticket_docs
    UNION ALL SELECT 'recommendations', _id, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(last_updated, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END FROM recommendation_docs
    UNION ALL SELECT 'reviews', _id, CASE WHEN regexp_full_match(submitted_at, '\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?Z?') THEN try_cast(replace(regexp_replace(submitted_at, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END FROM review_docs
)
SELECT collection, CAST(bt AS DATE) AS day, count(*) AS late_docs FROM t
WHERE bt IS NOT NULL AND CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000 - epoch_us(bt) >= 86400000000
GROUP BY 1, 2
