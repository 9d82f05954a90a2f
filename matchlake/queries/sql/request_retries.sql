WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY kind, gamename, tagline, puuid, page_start, page_size, matchid) AS request,
           row_number() OVER (ORDER BY received_at, seq) AS arrival, epoch_us(received_at) AS micros,
           CASE status WHEN 429 THEN coalesce(retry_after, 10) WHEN 503 THEN 0 END::BIGINT AS wait
    FROM api_responses
),
chained AS (
    SELECT *, count(*) FILTER (wait IS NULL)
        OVER (PARTITION BY request ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS chain
    FROM numbered
),
followed AS (SELECT *, lead(micros) OVER (PARTITION BY request, chain ORDER BY arrival) - micros AS pause FROM chained)
SELECT arg_min(seq, arrival) AS first_seq, kind, count(*) AS attempts, arg_max(status, arrival) AS final_status,
       (max(micros) - min(micros)) // 1000 AS elapsed_ms,
       coalesce(sum(wait) FILTER (pause IS NOT NULL), 0)::BIGINT AS wait_seconds,
       count(*) FILTER (pause < wait * 1000000) AS early_retries
FROM followed
GROUP BY request, chain, kind
