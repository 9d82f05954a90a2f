WITH bought AS (
    SELECT champion_tag, itemid, coalesce(gold_cost, 0) AS cost,
           sum(gold_cost) OVER (PARTITION BY champion_tag) AS all_gold
    FROM participant_items
    JOIN match_participants USING (participantid)
    JOIN (SELECT DISTINCT * FROM champion_tags WHERE champion_tag IS NOT NULL) USING (championid)
    LEFT JOIN game_items USING (itemid)
)
SELECT champion_tag, item_tag, count(*) AS item_rows, sum(cost)::BIGINT AS gold,
       gold / nullif(all_gold, 0) AS gold_share
FROM bought JOIN (SELECT DISTINCT * FROM item_tags WHERE item_tag IS NOT NULL) USING (itemid)
GROUP BY champion_tag, item_tag, all_gold
