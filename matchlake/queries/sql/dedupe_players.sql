WITH
-- include: match_documents
SELECT puuid, seq, pos, gamename, tagline, false AS track_history, NULL::DATE AS last_date_processed
FROM entries
QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY seq DESC, pos DESC) = 1
