WITH
-- include: match_verdicts
,
-- include: listings
,
-- include: accounts
,
-- include: catalogs
,
-- include: stale
SELECT 'champions' AS kind, 'cdn/' || versions[1] || '/data/en_US/champion.json' AS path FROM version_list
UNION
SELECT 'items', 'cdn/' || versions[1] || '/data/en_US/item.json' FROM version_list
UNION
SELECT 'account', 'accounts/' || path_key FROM resolved WHERE puuid IS NULL AND path_key IS NOT NULL
UNION
SELECT 'listing', 'matches/by-puuid/' || puuid || '/ids?start=0&count=20'
FROM stale
WHERE puuid NOT IN (SELECT puuid FROM listings WHERE page_start = 0)
UNION
SELECT 'match', 'matches/' || matchid
FROM listed
WHERE unseen AND NOT EXISTS (FROM match_verdicts WHERE verdict = 'accepted' AND requested = matchid)
