-- Each distinct roster entry with the player id of its latest valid account response.
accounts AS (
    SELECT gamename, tagline, arg_max(doc ->> '$.puuid', seq) AS puuid
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses WHERE kind = 'account')
    WHERE status = 200 AND json_type(doc, '$.puuid') = 'VARCHAR'
    GROUP BY gamename, tagline
),
resolved AS (
    SELECT DISTINCT r.gamename, r.tagline,
           replace(r.gamename, ' ', '%20') || '/' || replace(r.tagline, '#', '') AS path_key, a.puuid
    FROM roster r LEFT JOIN accounts a ON a.gamename = r.gamename AND a.tagline = replace(r.tagline, '#', '')
)
