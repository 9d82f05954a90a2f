WITH
-- include: games
SELECT puuid, month, championid, count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY puuid, month) AS share,
       (dense_rank() OVER (PARTITION BY puuid, month ORDER BY count(*) DESC))::INTEGER AS pool_rank
FROM games
WHERE championid IS NOT NULL
GROUP BY puuid, month, championid
