WITH
-- include: catalogs
,
kept AS (
    SELECT catalog_version, max(seq) AS seq, list_position((FROM version_list), catalog_version) AS place
    FROM catalogs
    WHERE kind = 'items' AND catalog_version IS NOT NULL
    GROUP BY catalog_version
),
steps AS (
    SELECT catalog_version, seq, lead(catalog_version) OVER (ORDER BY place) AS previous_version,
           lead(seq) OVER (ORDER BY place) AS previous_seq
    FROM kept
    WHERE place IS NOT NULL
    QUALIFY previous_seq IS NOT NULL
),
states AS (
    SELECT seq, id AS itemid, cost, to_json((name, cost, depth, list_sort(list_distinct(tags)))) AS state
    FROM catalog_entries
    WHERE id IS NOT NULL
),
newer AS (SELECT catalog_version, previous_version, states.* FROM steps JOIN states USING (seq)),
older AS (SELECT catalog_version, previous_version, states.* FROM steps JOIN states ON states.seq = previous_seq)
SELECT catalog_version, itemid, previous_version,
       CASE WHEN older.state IS NULL THEN 'added' WHEN newer.state IS NULL THEN 'removed'
           ELSE 'changed' END AS change_kind,
       older.cost AS old_cost, newer.cost AS new_cost
FROM newer FULL JOIN older USING (catalog_version, previous_version, itemid)
WHERE newer.state IS DISTINCT FROM older.state
