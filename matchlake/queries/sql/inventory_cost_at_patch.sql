WITH
-- include: catalogs
,
-- include: games
,
patch_catalogs AS (
    SELECT [split_part(catalog_version, '.', 1)::INTEGER, split_part(catalog_version, '.', 2)::INTEGER] AS patch,
           max(seq) AS seq
    FROM catalogs
    WHERE kind = 'items' AND regexp_full_match(catalog_version, '(?s)[0-9]{1,9}\.[0-9]{1,9}(\..*)?')
    GROUP BY patch
),
prices AS (
    SELECT major, minor, id AS itemid, arg_max(cost, patch) AS price
    FROM catalog_entries
    JOIN patch_catalogs USING (seq)
    JOIN (SELECT DISTINCT major, minor FROM matches WHERE has_patch) ON patch <= [major, minor]
    WHERE cost IS NOT NULL
    GROUP BY ALL
)
SELECT participantid, count(*) AS item_rows, count(*) - count(price) AS unpriced_rows,
       coalesce(sum(price), 0)::BIGINT AS cost
FROM participant_items
JOIN match_participants USING (participantid)
JOIN matches USING (matchid)
LEFT JOIN prices USING (major, minor, itemid)
WHERE has_patch
GROUP BY participantid
