-- Status changes between consecutive ticket versions.
WITH v AS (
    SELECT lag(lower(trim(status))) OVER (PARTITION BY ticket_id ORDER BY _id) AS from_status,
        lower(trim(status)) AS to_status,
        row_number() OVER (PARTITION BY ticket_id ORDER BY _id) AS rn
    FROM ticket_docs WHERE ticket_id IS NOT NULL
)
SELECT from_status, to_status, count(*) AS transitions FROM v
WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2
