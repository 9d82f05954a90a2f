-- include: match_verdicts
,
-- The valid match documents, their entries and their filled item slots.
valid_matches AS MATERIALIZED (SELECT * FROM match_verdicts WHERE verdict = 'accepted'),
documents AS (
    SELECT seq, received_at, requested,
           (doc ->> '$.info.platformId') || '_' || (doc ->> '$.info.gameId') AS matchid,
           (doc ->> '$.info.gameCreation')::BIGINT AS match_time,
           (doc ->> '$.info.gameDuration')::DOUBLE AS duration,
           doc ->> '$.info.queueId' AS queueid,
           doc ->> '$.info.gameVersion' AS gameversion,
           (doc ->> '$.info.gameMode') IS DISTINCT FROM 'STRAWBERRY' AS ordinary,
           doc -> '$.info.participants[*]' AS participants,
           seq = max(seq) OVER (PARTITION BY matchid) AS is_latest,
           seq = min(seq) OVER (PARTITION BY matchid) AS is_first
    FROM valid_matches
),
entries AS (
    SELECT seq, received_at, matchid, match_time, ordinary, is_latest, entry, (place - 1)::INTEGER AS pos,
           (entry ->> 'puuid') || matchid AS participantid,
           entry ->> 'puuid' AS puuid,
           entry ->> 'riotIdGameName' AS gamename,
           entry ->> 'riotIdTagline' AS tagline,
           CASE WHEN ordinary THEN entry END AS play,
           (play ->> 'championId')::BIGINT AS championid,
           play ->> 'teamPosition' AS participant_role,
           (play ->> 'goldEarned')::INTEGER AS gold_earned,
           (play ->> 'totalDamageDealtToChampions')::INTEGER AS damage_dealt_to_champions,
           (play ->> 'totalHeal')::INTEGER AS total_healing,
           (play ->> 'kills')::INTEGER AS kills,
           (play ->> 'deaths')::INTEGER AS deaths,
           (play ->> 'assists')::INTEGER AS assists,
           (play ->> 'visionScore')::INTEGER AS vision_score,
           coalesce((entry ->> 'win')::BOOLEAN, false) AS win
    FROM (SELECT *, unnest(participants) AS entry, generate_subscripts(participants, 1) AS place FROM documents)
),
slots AS (
    SELECT seq, pos, is_latest, participantid, item_slot::INTEGER AS item_slot,
           (entry ->> ('item' || item_slot))::BIGINT AS itemid
    FROM (SELECT *, unnest(range(7)) AS item_slot FROM entries WHERE ordinary)
    WHERE itemid IS DISTINCT FROM 0
)
