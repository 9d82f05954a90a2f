WITH
-- include: match_documents
SELECT matchid, seq, match_time, duration, queueid, gameversion
FROM documents ANTI JOIN game_matches USING (matchid)
WHERE is_latest
