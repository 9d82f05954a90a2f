WITH
-- include: match_documents
SELECT puuid, gamename, tagline, match_time, seq
FROM entries
WHERE match_time IS NOT NULL AND gamename <> '' AND tagline <> ''
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY match_time DESC, seq DESC, pos DESC) = 1
