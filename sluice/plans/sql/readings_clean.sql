-- Indoor readings with a parsed day-first date and every field present.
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
)
SELECT id, room_id, noted_date, temp, out_in FROM clean
