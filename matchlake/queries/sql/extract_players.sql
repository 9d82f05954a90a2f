WITH
-- include: match_documents
SELECT seq, pos, puuid, gamename, tagline, false AS track_history, NULL::DATE AS last_date_processed FROM entries
