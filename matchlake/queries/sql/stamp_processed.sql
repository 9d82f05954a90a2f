WITH
-- include: listings
,
-- include: stale
,
up_to_date AS (
    SELECT puuid
    FROM listings SEMI JOIN stale USING (puuid)
    WHERE page_start = 0
    GROUP BY puuid
    HAVING max(seq) NOT IN (SELECT seq FROM listed WHERE unseen AND pos < 20)
)
SELECT * REPLACE (if(puuid IN (FROM up_to_date), DATE '2024-02-01', last_date_processed) AS last_date_processed)
FROM players
