-- The pairs of players who share at least three sides.
side_members AS (
    SELECT DISTINCT matchid, coalesce(win, false) AS win, puuid FROM match_participants
),
teammates AS (
    SELECT a.puuid AS puuid_a, b.puuid AS puuid_b, count(*) AS sides, count(*) FILTER (win) AS wins,
           count(DISTINCT matchid) AS matches
    FROM side_members a JOIN side_members b USING (matchid, win)
    WHERE a.puuid < b.puuid
    GROUP BY ALL
    HAVING count(*) >= 3
)
