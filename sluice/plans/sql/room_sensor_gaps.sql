-- Per room, runs of three or more hours without a clean reading.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(noted_date, '(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})')
             THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
    FROM readings
),
clean AS (
    SELECT id, room_id, CAST(ts AS DATE) AS noted_date, temp, out_in, ts
    FROM parsed
    WHERE out_in = 'In' AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
      AND room_id IS NOT NULL AND room_id <> ''
),
hours AS (SELECT DISTINCT room_id, date_trunc('hour', ts) AS hour FROM clean),
steps AS (SELECT room_id, lag(hour) OVER (PARTITION BY room_id ORDER BY hour) AS prev, hour FROM hours)
SELECT room_id, prev + INTERVAL 1 HOUR AS gap_start, hour AS gap_end,
    CAST(date_diff('hour', prev, hour) - 1 AS BIGINT) AS missing_hours
FROM steps WHERE prev IS NOT NULL AND date_diff('hour', prev, hour) - 1 >= 3
