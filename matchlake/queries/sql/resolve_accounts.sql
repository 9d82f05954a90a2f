WITH
-- include: accounts
SELECT *, EXISTS (FROM players WHERE players.puuid = resolved.puuid) AS is_stored FROM resolved
