WITH
-- include: games
,
numbered AS (
    SELECT puuid, win, row_number() OVER (PARTITION BY puuid ORDER BY match_time, participantid) AS game_no,
           game_no - row_number() OVER (PARTITION BY puuid, win ORDER BY match_time, participantid) AS streak
    FROM games
),
streaks AS (SELECT puuid, win, count(*) AS length, max(game_no) AS last_game FROM numbered GROUP BY puuid, win, streak)
SELECT puuid, max(last_game) AS games, max(if(win, length, 0)) AS longest_wins,
       max(if(win, 0, length)) AS longest_losses,
       arg_max(if(win, length, -length), last_game) AS current_streak
FROM streaks
GROUP BY puuid
