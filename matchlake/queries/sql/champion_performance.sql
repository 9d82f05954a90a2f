SELECT championid, champion_name, count(*) AS games, count(*) FILTER (win) AS wins, wins / games AS win_rate,
       games / sum(count(*)) OVER () AS pick_share, count(DISTINCT puuid) AS player_count,
       (sum(kills) + sum(assists)) / greatest(coalesce(sum(deaths), 0), 1) AS kda
FROM match_participants LEFT JOIN champions USING (championid)
WHERE championid IS NOT NULL
GROUP BY championid, champion_name
