-- The valid listings, and their non-null ids with whether the listing's player has a row of that match.
listings AS (
    SELECT seq, received_at, puuid, page_start, page_size, doc ->> '$[*]' AS ids
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses WHERE kind = 'listing')
    WHERE status = 200 AND puuid IS NOT NULL AND page_start IS NOT NULL AND json_type(doc) = 'ARRAY'
      AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$[*]'))
),
listed AS (
    SELECT * EXCLUDE (ids, place), page_start::BIGINT + place - 1 AS pos,
           NOT EXISTS (FROM match_participants p WHERE p.puuid = l.puuid AND p.matchid = l.matchid) AS unseen
    FROM (SELECT *, unnest(ids) AS matchid, generate_subscripts(ids, 1) AS place FROM listings) l
    WHERE matchid IS NOT NULL
)
