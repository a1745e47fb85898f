-- Rows of the export per parsed day and cleaning outcome.
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(noted_date, '(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})')
             THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
    FROM readings
)
SELECT CAST(ts AS DATE) AS day, CASE
        WHEN out_in IS NULL OR out_in <> 'In' THEN 'not_indoor'
        WHEN ts IS NULL THEN 'bad_date'
        WHEN temp IS NULL OR isnan(temp) THEN 'missing_temp'
        WHEN room_id IS NULL OR room_id = '' THEN 'missing_room'
        ELSE 'clean' END AS outcome, count(*) AS rows
FROM parsed GROUP BY 1, 2
