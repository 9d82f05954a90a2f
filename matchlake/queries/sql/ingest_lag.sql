WITH
-- include: match_documents
,
lags AS (
    SELECT received_at::DATE AS run_day, epoch_ms(date_trunc('millisecond', received_at)) - match_time AS lag,
           count(*) OVER (PARTITION BY run_day) AS match_count,
           count(*) OVER (PARTITION BY run_day ORDER BY lag) AS not_above
    FROM documents
    WHERE is_first AND match_time IS NOT NULL
)
SELECT run_day, match_count, min(lag) FILTER (2 * not_above >= match_count) AS median_lag_ms,
       min(lag) FILTER (20 * not_above >= 19 * match_count) AS p95_lag_ms, max(lag) AS max_lag_ms
FROM lags
GROUP BY ALL
