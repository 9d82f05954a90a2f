WITH
-- include: listings
SELECT puuid, matchid, min(pos) AS pos, matchid IN (SELECT matchid FROM game_matches) AS match_stored
FROM listed
WHERE unseen AND seq IN (SELECT max(seq) FROM listings GROUP BY puuid, page_start, page_size)
GROUP BY puuid, matchid
