-- Per room and day, mean indoor minus mean outdoor temperature.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(noted_date, '(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})')
             THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts,
        lower(trim(out_in)) AS side
    FROM readings
),
once AS (
    SELECT id, any_value(room_id) AS room_id, any_value(CAST(ts AS DATE)) AS noted_date,
           any_value(temp) AS temp, any_value(side) AS side
    FROM parsed
    WHERE room_id IS NOT NULL AND room_id <> '' AND ts IS NOT NULL AND temp IS NOT NULL
      AND NOT isnan(temp) AND side IN ('in', 'out')
    GROUP BY id
),
g AS (
    SELECT room_id, noted_date, avg(temp) FILTER (WHERE side = 'in') AS avg_in,
           avg(temp) FILTER (WHERE side = 'out') AS avg_out
    FROM once GROUP BY room_id, noted_date
)
SELECT room_id, noted_date, avg_in, avg_out, avg_in - avg_out AS gap FROM g
WHERE avg_in IS NOT NULL AND avg_out IS NOT NULL
