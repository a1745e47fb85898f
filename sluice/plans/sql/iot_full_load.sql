-- The full calendar reload: indoor rows with a date and a temp, trimmed.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(noted_date, '(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})')
             THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
    FROM readings
),
rows AS (
    SELECT id, CAST(ts AS DATE) AS noted_date, temp, room_id FROM parsed
    WHERE out_in = 'In' AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
),
bounds AS (SELECT quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi FROM rows)
SELECT r.id, r.noted_date, r.temp, r.room_id FROM rows r, bounds b WHERE r.temp BETWEEN b.lo AND b.hi
