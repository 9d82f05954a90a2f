WITH
-- include: stale
SELECT DISTINCT puuid, matchid FROM match_participants JOIN stale USING (puuid) WHERE matchid IS NOT NULL
