WITH
-- include: games
,
ended AS (SELECT *, floor(match_time + 1000 * duration)::BIGINT AS game_end FROM games WHERE duration >= 0),
marked AS (
    SELECT *, match_time - max(game_end) OVER (
        PARTITION BY puuid ORDER BY match_time, participantid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) > 1800000 AS opens
    FROM ended
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY puuid ORDER BY match_time, participantid) AS sitting
    FROM marked
)
SELECT puuid, min(match_time) AS session_start, max(game_end) AS session_end, count(*) AS games,
       count(*) FILTER (win) AS wins
FROM numbered
GROUP BY puuid, sitting
