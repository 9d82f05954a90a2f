WITH
-- include: match_documents
,
staged (seq, pos, column_name, max_length, full_value) AS (
    SELECT seq, -1, 'matchid', 14, matchid FROM documents
    UNION ALL SELECT seq, -1, 'gameversion', 30, gameversion FROM documents
    UNION ALL SELECT seq, pos, 'participantid', 92, participantid FROM entries
    UNION ALL SELECT seq, pos, 'puuid', 78, puuid FROM entries
    UNION ALL SELECT seq, pos, 'gamename', 23, gamename FROM entries
    UNION ALL SELECT seq, pos, 'tagline', 5, tagline FROM entries
    UNION ALL SELECT seq, pos, 'participant_role', 10, participant_role FROM entries
)
SELECT seq, pos, column_name, max_length, length(full_value)::INTEGER AS actual_length, full_value
FROM staged
WHERE length(full_value) > max_length
