-- Per room, the longest run of consecutive days whose trimmed maximum reached 30.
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
),
hot AS (SELECT room_id, noted_date FROM trimmed GROUP BY room_id, noted_date HAVING max(temp) >= 30.0),
runs AS (
    SELECT room_id, noted_date - CAST(row_number() OVER (PARTITION BY room_id ORDER BY noted_date) AS INTEGER) AS grp,
           noted_date FROM hot
),
lens AS (SELECT room_id, grp, CAST(count(*) AS INTEGER) AS days, min(noted_date) AS first_day FROM runs GROUP BY room_id, grp)
SELECT room_id, days AS longest_days, first_day FROM (
    SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY days DESC, first_day) AS rn FROM lens
) WHERE rn = 1
