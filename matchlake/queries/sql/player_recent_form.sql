WITH
-- include: games
SELECT participantid, puuid, row_number() OVER (PARTITION BY puuid ORDER BY match_time, participantid) AS game_no,
       avg(win::INTEGER) OVER span AS win_rate,
       (sum(kills) OVER span + sum(assists) OVER span) / greatest(coalesce(sum(deaths) OVER span, 0), 1) AS kda
FROM games
WINDOW span AS (PARTITION BY puuid ORDER BY match_time, participantid ROWS 19 PRECEDING)
