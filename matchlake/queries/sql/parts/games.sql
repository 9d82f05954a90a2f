-- Matches with their queue, patch and UTC day, and the participants of a known player at a known time.
matches AS (
    SELECT * EXCLUDE (queueid),
           CASE WHEN regexp_full_match(queueid, '[0-9]{1,18}') THEN try_cast(queueid AS BIGINT) END AS queue_as_given,
           CASE WHEN queue_as_given = 710 THEN 700 ELSE queue_as_given END AS queue,
           regexp_full_match(split_part(gameversion, '.', 1), '[0-9]{1,9}')
               AND regexp_full_match(split_part(gameversion, '.', 2), '[0-9]{1,9}') AS has_patch,
           CASE WHEN has_patch THEN try_cast(split_part(gameversion, '.', 1) AS INTEGER) END AS major,
           CASE WHEN has_patch THEN try_cast(split_part(gameversion, '.', 2) AS INTEGER) END AS minor,
           epoch_ms(match_time)::DATE AS match_day,
           date_trunc('month', match_day)::DATE AS month
    FROM game_matches
),
games AS (
    SELECT * REPLACE (coalesce(win, false) AS win)
    FROM match_participants JOIN matches USING (matchid)
    WHERE puuid IS NOT NULL AND match_time IS NOT NULL
)
