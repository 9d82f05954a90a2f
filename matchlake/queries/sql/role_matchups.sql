WITH picks AS (
    SELECT matchid, participant_role, championid, coalesce(win, false) AS win
    FROM match_participants
    WHERE championid IS NOT NULL AND participant_role <> ''
)
SELECT participant_role, a.championid, b.championid AS opponentid, count(*) AS meetings,
       count(*) FILTER (a.win) AS wins, wins / meetings AS win_rate
FROM picks a JOIN picks b USING (matchid, participant_role)
WHERE a.win <> b.win
GROUP BY participant_role, a.championid, b.championid
