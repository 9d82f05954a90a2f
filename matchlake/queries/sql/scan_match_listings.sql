WITH
-- include: listings
SELECT seq, puuid, pos, matchid FROM listed
