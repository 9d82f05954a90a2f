WITH
-- include: match_documents
,
incoming AS (SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY puuid ORDER BY seq DESC, pos DESC) = 1),
paired AS (
    SELECT puuid, s, n, CASE
        WHEN s.puuid IS NULL THEN 'inserted'
        WHEN s.gamename <> n.gamename OR s.tagline <> n.tagline THEN 'updated'
        ELSE 'kept'
    END AS action
    FROM players s FULL JOIN incoming n USING (puuid)
)
SELECT puuid, if(action = 'kept', s.gamename, n.gamename) AS gamename,
       if(action = 'kept', s.tagline, n.tagline) AS tagline,
       if(action = 'inserted', false, s.track_history) AS track_history, s.last_date_processed, action
FROM paired
