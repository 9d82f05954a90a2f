SELECT source, seq, kind, status,
       CASE WHEN status = 200 THEN 'usable' WHEN status IN (429, 503) THEN 'retry' ELSE 'failed' END AS outcome,
       CASE status WHEN 429 THEN coalesce(retry_after, 10) WHEN 503 THEN 0 END AS wait_seconds
FROM (
    SELECT 'api_responses' AS source, seq, kind, status, retry_after FROM api_responses
    UNION ALL
    SELECT 'catalog_responses', seq, kind, status, retry_after FROM catalog_responses
)
