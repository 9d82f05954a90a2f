WITH held AS (
    SELECT DISTINCT participantid, championid, win, itemid
    FROM participant_items JOIN match_participants USING (participantid)
    WHERE championid IS NOT NULL AND itemid IS NOT NULL
),
per_champion AS (
    SELECT championid, count(DISTINCT participantid) AS all_games,
           count(DISTINCT participantid) FILTER (win) AS all_wins
    FROM held
    GROUP BY championid
),
per_item AS (SELECT championid, itemid, count(*) AS holders, count(*) FILTER (win) AS wins FROM held GROUP BY ALL)
SELECT championid, itemid, item_name, holders, holders / all_games AS hold_rate, wins / holders AS win_rate,
       (all_wins - wins) / nullif(all_games - holders, 0) AS win_rate_without
FROM per_item JOIN per_champion USING (championid) LEFT JOIN game_items USING (itemid)
