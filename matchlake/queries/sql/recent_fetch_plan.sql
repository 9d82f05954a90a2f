WITH
-- include: match_verdicts
,
-- include: listings
,
-- include: stale
SELECT matchid, count(DISTINCT puuid) AS wanted_by, min(pos)::INTEGER AS best_pos,
       EXISTS (FROM match_verdicts WHERE verdict = 'accepted' AND requested = matchid) AS landed
FROM listed SEMI JOIN stale USING (puuid)
WHERE unseen AND pos < 20 AND seq IN (SELECT max(seq) FROM listings WHERE page_start = 0 GROUP BY puuid)
GROUP BY matchid
