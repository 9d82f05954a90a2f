WITH
-- include: stale
SELECT puuid, (DATE '2024-02-01' - last_date_processed)::INTEGER AS days_stale,
       row_number() OVER (ORDER BY last_date_processed NULLS FIRST, puuid) AS queue_position,
       (queue_position + 49) // 50 AS run_no
FROM stale
