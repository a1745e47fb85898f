-- Per collection: documents, keys, most versions of one key, multi-version keys, documents without key.
WITH k AS (
    SELECT 'sessions' AS collection, session_id AS key FROM session_docs
    UNION ALL SELECT 'events', event_id FROM event_docs
    UNION ALL SELECT 'tickets', ticket_id FROM ticket_docs
    UNION ALL SELECT 'recommendations', user_id FROM recommendation_docs
    UNION ALL SELECT 'reviews', review_id FROM review_docs
),
n AS (SELECT collection, key, count(*) AS n FROM k GROUP BY 1, 2)
SELECT collection, sum(n) AS docs, count(*) FILTER (WHERE key IS NOT NULL) AS keys,
    coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS max_versions,
    count(*) FILTER (WHERE key IS NOT NULL AND n >= 2) AS multi_version_keys,
    coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys
FROM n GROUP BY collection
