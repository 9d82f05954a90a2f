SELECT participantid, count(*) OVER side AS side_size,
       (kills::BIGINT + assists) / nullif(sum(kills) OVER side, 0) AS kill_participation,
       damage_dealt_to_champions / nullif(sum(damage_dealt_to_champions) OVER side, 0) AS damage_share,
       gold_earned / nullif(sum(gold_earned) OVER side, 0) AS gold_share
FROM match_participants
WHERE matchid IS NOT NULL
WINDOW side AS (PARTITION BY matchid, coalesce(win, false))
