SELECT puuid, gamename, tagline, track_history, count(*) AS games, count(*) FILTER (win) AS wins,
       wins / games AS win_rate,
       (sum(kills) + sum(assists)) / greatest(coalesce(sum(deaths), 0), 1) AS kda,
       avg(gold_earned) AS avg_gold, avg(damage_dealt_to_champions) AS avg_damage,
       avg(total_healing) AS avg_healing, avg(vision_score) AS avg_vision
FROM match_participants LEFT JOIN players USING (puuid)
WHERE puuid IS NOT NULL
GROUP BY puuid, gamename, tagline, track_history
