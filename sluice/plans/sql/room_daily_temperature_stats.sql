-- Per room and day: distinct clean readings and their min, max and mean.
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
once AS (SELECT id, any_value(room_id) AS room_id, any_value(noted_date) AS noted_date, any_value(temp) AS temp FROM clean GROUP BY id)
SELECT room_id, noted_date, count(*) AS readings, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM once GROUP BY room_id, noted_date
