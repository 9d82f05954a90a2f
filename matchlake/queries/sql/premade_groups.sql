WITH RECURSIVE
-- include: teammates
,
links AS (
    SELECT puuid_a AS puuid, puuid_b AS partner, matches FROM teammates WHERE matches >= 3
    UNION ALL
    SELECT puuid_b, puuid_a, matches FROM teammates WHERE matches >= 3
),
reach AS (
    SELECT puuid, puuid AS origin FROM links GROUP BY puuid HAVING puuid < min(partner)
    UNION
    SELECT partner, origin FROM reach JOIN links USING (puuid) WHERE origin < partner
),
circles AS (SELECT puuid, min(origin) AS group_id FROM reach GROUP BY puuid)
SELECT puuid, count(*) AS partners, first(partner ORDER BY matches DESC, partner) AS best_partner, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM links JOIN circles USING (puuid)
GROUP BY puuid, group_id
