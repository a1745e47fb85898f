-- Readings the daily cleaning drops, with the first failed rule.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(noted_date, '(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})')
             THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
    FROM readings
)
SELECT id, room_id, noted_date, temp, out_in, reason FROM (
    SELECT *, CASE
        WHEN out_in IS NULL OR out_in <> 'In' THEN 'not_indoor'
        WHEN ts IS NULL THEN 'bad_date'
        WHEN temp IS NULL OR isnan(temp) THEN 'missing_temp'
        WHEN room_id IS NULL OR room_id = '' THEN 'missing_room'
    END AS reason FROM parsed
) WHERE reason IS NOT NULL
