WITH
-- include: match_documents
,
new_players AS (
    SELECT * FROM entries WHERE is_latest QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY seq DESC, pos DESC) = 1
),
new_participants AS (
    SELECT * FROM entries WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY participantid ORDER BY seq DESC, pos DESC) = 1
),
pairs (table_name, key_value, seq, stored, incoming, column_name) AS (
    SELECT 'players', puuid, seq, to_json(s), to_json(n), unnest(['gamename', 'tagline'])
    FROM players s JOIN (SELECT seq, puuid, gamename, tagline FROM new_players) n USING (puuid)
    UNION ALL
    SELECT 'game_matches', matchid, seq, to_json(s), to_json(n),
           unnest(['match_time', 'duration', 'queueid', 'gameversion'])
    FROM (SELECT * REPLACE (if(duration = 0, 0, duration) AS duration) FROM game_matches) s
    JOIN (SELECT * EXCLUDE (participants) REPLACE (if(duration = 0, 0, duration) AS duration) FROM documents) n
        USING (matchid)
    WHERE is_latest
    UNION ALL
    SELECT 'match_participants', participantid, seq, to_json(s), to_json(n),
           unnest(['championid', 'participant_role', 'gold_earned', 'damage_dealt_to_champions', 'total_healing',
                   'kills', 'deaths', 'assists', 'vision_score', 'win'])
    FROM match_participants s JOIN (SELECT * EXCLUDE (entry, play) FROM new_participants) n USING (participantid)
),
changes AS (
    SELECT table_name, key_value, column_name, seq, stored ->> column_name AS was, incoming ->> column_name AS comes,
           CASE WHEN was IS NULL THEN 'filled' WHEN comes IS NULL THEN 'cleared' ELSE 'changed' END AS change_kind
    FROM pairs
    WHERE was IS DISTINCT FROM comes
)
SELECT table_name, key_value, column_name, change_kind, seq,
       table_name <> 'match_participants'
           AND bool_or(change_kind = 'changed') OVER (PARTITION BY table_name, key_value) AS applied
FROM changes
