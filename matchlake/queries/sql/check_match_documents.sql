WITH
-- include: match_documents
SELECT seq, verdict, matchid, len(participants)::INTEGER AS entries
FROM match_verdicts LEFT JOIN documents USING (seq)
