-- Per day, the trimmed reading with the lowest temperature.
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
bounds AS (
    SELECT quantile_cont(temp, 0.05) AS lo, quantile_cont(temp, 0.95) AS hi FROM clean
),
trimmed AS (
    SELECT c.id, c.room_id, c.noted_date, c.temp, c.out_in
    FROM clean c, bounds b WHERE c.temp BETWEEN b.lo AND b.hi
)
SELECT noted_date, id, room_id, temp FROM (
    SELECT *, row_number() OVER (PARTITION BY noted_date ORDER BY temp, id) AS rn FROM trimmed
) WHERE rn = 1
