WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY kind ORDER BY received_at) + INTERVAL 60 SECOND AS opens
    FROM api_responses
    WHERE status IN (429, 503)
),
numbered AS (
    SELECT *, epoch_ms(date_trunc('millisecond', received_at)) AS millis,
           count(*) FILTER (opens) OVER (PARTITION BY kind ORDER BY received_at) AS episode
    FROM marked
)
SELECT kind, min(millis) AS start_ms, max(millis) AS end_ms, count(*) AS responses,
       count(*) FILTER (status = 429) AS throttled
FROM numbered
GROUP BY kind, episode
