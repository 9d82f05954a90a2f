WITH
-- include: games
SELECT grouping(month) = 1 AS all_months, grouping(queue) = 1 AS all_queues,
       grouping(participant_role) = 1 AS all_roles,
       month, queue, participant_role, count(*) AS games, count(*) FILTER (win) AS wins, wins / count(*) AS win_rate,
       count(DISTINCT matchid) AS match_count, count(DISTINCT puuid) AS player_count
FROM match_participants LEFT JOIN matches USING (matchid)
GROUP BY CUBE (month, queue, participant_role)
HAVING count(*) > 0
