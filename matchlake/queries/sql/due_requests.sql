WITH RECURSIVE
-- include: listings
,
-- include: accounts
,
-- include: catalogs
,
-- include: stale
,
todays_pages AS (
    SELECT puuid, page_start, max(seq) AS seq
    FROM listings
    WHERE received_at::DATE = DATE '2024-02-01' AND page_size = 100
    GROUP BY ALL
),
walked AS (
    SELECT puuid, 0::BIGINT AS page_start FROM resolved WHERE puuid IS NOT NULL
    UNION
    SELECT puuid, page_start + 100
    FROM walked JOIN todays_pages USING (puuid, page_start)
    WHERE seq IN (SELECT seq FROM listed WHERE unseen)
),
todays_catalogs AS (
    SELECT b.kind
    FROM catalog_bodies b JOIN catalog_responses USING (seq)
    WHERE received_at::DATE = DATE '2024-02-01' AND json_type(doc) = 'ARRAY'
      AND (b.kind = 'queues' OR list_distinct(json_type(doc, '$[*]')) = ['VARCHAR'])
)
SELECT * FROM (VALUES ('versions', 'api/versions.json'), ('queues', 'queues.json')) AS lists (kind, path)
WHERE kind NOT IN (FROM todays_catalogs)
UNION
SELECT 'history', 'matches/by-puuid/' || puuid || '/ids?start=' || page_start || '&count=100'
FROM walked ANTI JOIN todays_pages USING (puuid, page_start)
UNION
SELECT 'recent', 'matches/by-puuid/' || puuid || '/ids?start=0&count=20'
FROM stale ANTI JOIN resolved USING (puuid)
WHERE puuid NOT IN (SELECT puuid FROM listings WHERE page_start = 0 AND received_at::DATE = DATE '2024-02-01')
