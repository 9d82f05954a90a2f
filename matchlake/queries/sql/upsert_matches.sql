WITH
-- include: match_documents
,
incoming AS (SELECT matchid, match_time, duration, queueid, gameversion FROM documents WHERE is_latest),
paired AS (
    SELECT s, n, CASE
        WHEN s.matchid IS NULL THEN 'inserted'
        WHEN s.match_time <> n.match_time OR s.duration <> n.duration OR s.queueid <> n.queueid
            OR s.gameversion <> n.gameversion THEN 'updated'
        ELSE 'kept'
    END AS action
    FROM game_matches s FULL JOIN incoming n ON s.matchid = n.matchid
)
SELECT unnest(if(action = 'kept', s, n)), action FROM paired
