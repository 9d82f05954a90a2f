WITH
-- include: games
,
inventories AS (
    SELECT participantid, list(itemid ORDER BY itemid) AS itemids, sum(gold_cost)::BIGINT AS item_gold
    FROM participant_items LEFT JOIN game_items USING (itemid)
    WHERE itemid IS NOT NULL
    GROUP BY participantid
),
held_tags AS (
    SELECT participantid, list(DISTINCT item_tag ORDER BY item_tag) AS tags
    FROM participant_items JOIN item_tags USING (itemid)
    WHERE item_tag IS NOT NULL
    GROUP BY participantid
),
classes AS (
    SELECT championid, list(DISTINCT champion_tag ORDER BY champion_tag) AS tags
    FROM champion_tags
    WHERE champion_tag IS NOT NULL
    GROUP BY championid
)
SELECT p.* EXCLUDE (queueid), gamename, tagline, track_history, match_time, duration, gameversion, champion_name,
       queue, queue_name, queue_description, coalesce(itemids, []) AS itemids, coalesce(item_gold, 0) AS item_gold,
       coalesce(classes.tags, []) AS champion_tags, coalesce(held_tags.tags, []) AS item_tags
FROM match_participants p
LEFT JOIN players USING (puuid)
LEFT JOIN matches USING (matchid)
LEFT JOIN champions USING (championid)
LEFT JOIN queue_ids ON queue_ids.queueid = queue
LEFT JOIN inventories USING (participantid)
LEFT JOIN held_tags USING (participantid)
LEFT JOIN classes USING (championid)
