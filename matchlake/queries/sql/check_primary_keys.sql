WITH
-- include: match_documents
,
staged (table_name, key_value, seq, content, is_stored) AS (
    SELECT 'players', puuid, seq, to_json((gamename, tagline)), puuid IN (SELECT puuid FROM players) FROM entries
    UNION ALL
    SELECT 'game_matches', matchid, seq, to_json((match_time, duration, queueid, gameversion)),
           matchid IN (SELECT matchid FROM game_matches)
    FROM documents
    UNION ALL
    SELECT 'match_participants', participantid, seq,
           to_json((puuid, matchid, championid, participant_role, gold_earned, damage_dealt_to_champions,
                    total_healing, kills, deaths, assists, vision_score, win)),
           participantid IN (SELECT participantid FROM match_participants)
    FROM entries
)
SELECT table_name, key_value, count(*) AS staged_rows, count(DISTINCT content) AS variants, max(seq) AS last_seq,
       is_stored
FROM staged
GROUP BY ALL
HAVING count(*) > 1
