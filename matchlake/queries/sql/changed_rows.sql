WITH
-- include: match_documents
SELECT matchid, seq, n.match_time, n.duration, n.queueid, n.gameversion
FROM documents n JOIN game_matches s USING (matchid)
WHERE is_latest
  AND (n.match_time <> s.match_time OR n.duration <> s.duration OR n.queueid <> s.queueid
      OR n.gameversion <> s.gameversion)
