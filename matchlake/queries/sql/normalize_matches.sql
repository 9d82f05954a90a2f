WITH
-- include: match_documents
SELECT seq, matchid, match_time, duration, queueid, gameversion FROM documents
