WITH
-- include: games
,
per_patch AS (
    SELECT championid, major, minor, count(*) AS games, count(*) FILTER (win) / count(*) AS win_rate,
           count(*) / sum(count(*)) OVER (PARTITION BY major, minor) AS pick_share
    FROM match_participants JOIN matches USING (matchid)
    WHERE championid IS NOT NULL AND has_patch
    GROUP BY championid, major, minor
)
SELECT *, lag(win_rate) OVER by_patch AS previous_win_rate, lag(pick_share) OVER by_patch AS previous_pick_share
FROM per_patch
WINDOW by_patch AS (PARTITION BY championid ORDER BY major, minor)
