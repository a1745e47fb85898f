-- Users who come back, by week of their first session.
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
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM sessions WHERE start_time IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_no, any_value(cohort_users) AS cohort_users,
    count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week) GROUP BY 1, 2
