WITH RECURSIVE held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY participantid) AS basket, itemid
    FROM participant_items
    WHERE participantid IS NOT NULL AND itemid IS NOT NULL
),
total AS (SELECT count(DISTINCT basket) AS baskets FROM held),
grown AS (
    SELECT basket, itemid::VARCHAR AS item_set, itemid AS largest, 1 AS set_size FROM held
    UNION ALL
    SELECT basket, item_set || ',' || itemid, itemid, set_size + 1
    FROM grown JOIN held USING (basket)
    WHERE itemid > largest AND set_size < 7
    QUALIFY 200 * count(*) OVER (PARTITION BY item_set, itemid) >= (FROM total)
)
SELECT item_set, set_size, count(*) AS baskets, count(*) / (FROM total) AS support
FROM grown
WHERE set_size >= 2
GROUP BY item_set, set_size
