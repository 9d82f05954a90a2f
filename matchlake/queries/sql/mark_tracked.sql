WITH
-- include: accounts
SELECT * REPLACE (if(puuid IN (SELECT puuid FROM resolved), true, track_history) AS track_history) FROM players
