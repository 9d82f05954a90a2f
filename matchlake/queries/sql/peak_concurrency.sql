WITH used AS (SELECT * FROM game_matches WHERE match_time IS NOT NULL AND duration > 0),
at_start AS (
    SELECT a.match_time, count(*) AS running
    FROM used a JOIN used b ON b.match_time <= a.match_time AND a.match_time < b.match_time + 1000 * b.duration
    GROUP BY a.matchid, a.match_time
)
SELECT epoch_ms(match_time)::DATE AS match_day, count(*) AS started, max(running) AS peak,
       first(match_time ORDER BY running DESC, match_time) AS peak_time
FROM at_start
GROUP BY match_day
