SELECT received_at::DATE AS run_day, hour(received_at)::INTEGER AS hour_of_day, kind,
       count(*) FILTER (status = 200) AS usable, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status = 503) AS unavailable, count(*) FILTER (status NOT IN (200, 429, 503)) AS failed,
       sum(if(status = 429, coalesce(retry_after, 10), 0))::BIGINT AS wait_seconds
FROM api_responses
GROUP BY ALL
