WITH RECURSIVE
-- include: listings
,
-- include: accounts
,
fresh AS (
    SELECT puuid, matchid, page_start // 100 AS page
    FROM listed SEMI JOIN resolved USING (puuid)
    WHERE unseen AND seq IN (
        SELECT max(seq) FROM listings
        WHERE page_size = 100 AND page_start >= 0 AND page_start % 100 = 0
        GROUP BY puuid, page_start
    )
),
reached AS (
    SELECT puuid, page FROM fresh WHERE page = 0
    UNION
    SELECT fresh.puuid, fresh.page FROM reached JOIN fresh ON fresh.puuid = reached.puuid
           AND fresh.page = reached.page + 1
)
SELECT *, EXISTS (FROM reached WHERE reached.puuid = f.puuid AND reached.page = f.page) AS selected
FROM (SELECT puuid, matchid, min(page) AS page FROM fresh GROUP BY ALL) f
