WITH
-- include: listings
,
-- include: stale
SELECT puuid, matchid, min(pos)::INTEGER AS pos
FROM listed SEMI JOIN stale USING (puuid)
WHERE unseen AND pos < 20 AND seq IN (SELECT max(seq) FROM listings WHERE page_start = 0 GROUP BY puuid)
GROUP BY puuid, matchid
