WITH picks AS (
    SELECT *, avg(win::INTEGER) OVER (PARTITION BY championid) AS own_rate
    FROM (SELECT DISTINCT matchid, coalesce(win, false) AS win, championid
    FROM match_participants WHERE matchid IS NOT NULL)
)
SELECT a.championid AS champion_a, b.championid AS champion_b, count(*) AS sides, count(*) FILTER (win) AS wins,
       wins / sides AS win_rate, any_value(a.own_rate + b.own_rate) / 2 AS expected_win_rate
FROM picks a JOIN picks b USING (matchid, win)
WHERE a.championid < b.championid
GROUP BY a.championid, b.championid
