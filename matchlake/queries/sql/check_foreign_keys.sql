WITH
-- include: match_documents
,
new_entries AS (SELECT * FROM entries WHERE is_latest),
new_slots AS (SELECT * FROM slots WHERE is_latest),
children (child_table, child_column, missing_value, staged) AS (
    SELECT 'champion_tags', 'championid', championid::VARCHAR, false FROM champion_tags
    UNION ALL SELECT 'item_tags', 'itemid', itemid::VARCHAR, false FROM item_tags
    UNION ALL SELECT 'match_participants', 'puuid', puuid, false FROM match_participants
    UNION ALL SELECT 'match_participants', 'matchid', matchid, false FROM match_participants
    UNION ALL SELECT 'match_participants', 'championid', championid::VARCHAR, false FROM match_participants
    UNION ALL SELECT 'match_participants', 'queueid', queueid::VARCHAR, false FROM match_participants
    UNION ALL SELECT 'participant_items', 'participantid', participantid, false FROM participant_items
    UNION ALL SELECT 'participant_items', 'itemid', itemid::VARCHAR, false FROM participant_items
    UNION ALL SELECT 'match_participants', 'championid', championid::VARCHAR, true FROM new_entries
    UNION ALL SELECT 'participant_items', 'itemid', itemid::VARCHAR, true FROM new_slots
),
parents (child_column, missing_value) AS (
    SELECT 'championid', championid::VARCHAR FROM champions
    UNION ALL SELECT 'itemid', itemid::VARCHAR FROM game_items
    UNION ALL SELECT 'queueid', queueid::VARCHAR FROM queue_ids
    UNION ALL SELECT 'puuid', puuid FROM players
    UNION ALL SELECT 'puuid', puuid FROM new_entries
    UNION ALL SELECT 'matchid', matchid FROM game_matches
    UNION ALL SELECT 'matchid', matchid FROM documents
    UNION ALL SELECT 'participantid', participantid FROM match_participants
    UNION ALL SELECT 'participantid', participantid FROM new_entries
)
SELECT child_table, child_column, missing_value,
       count(*) FILTER (NOT staged) AS stored_rows, count(*) FILTER (staged) AS staged_rows
FROM children ANTI JOIN parents USING (child_column, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
