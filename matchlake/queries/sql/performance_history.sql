WITH
-- include: games
SELECT puuid, month, count(*) AS games, count(*) FILTER (win) AS wins, wins / count(*) AS win_rate,
       (sum(kills) + sum(assists)) / greatest(coalesce(sum(deaths), 0), 1) AS kda,
       (sum(count(*)) OVER to_date)::BIGINT AS cumulative_games,
       sum(wins) OVER to_date / cumulative_games AS cumulative_win_rate
FROM games
GROUP BY puuid, month
WINDOW to_date AS (PARTITION BY puuid ORDER BY month)
