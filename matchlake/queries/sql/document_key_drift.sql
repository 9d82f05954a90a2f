WITH bodies AS (
    SELECT CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           CASE WHEN json_type(doc, '$.info.gameVersion') = 'VARCHAR'
                THEN string_split(doc ->> '$.info.gameVersion', '.') END AS pieces,
           regexp_full_match(pieces[1], '[0-9]{1,9}') AND regexp_full_match(pieces[2], '[0-9]{1,9}') AS has_patch
    FROM api_responses
    WHERE kind = 'match' AND status = 200
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY major, minor) AS entries
    FROM (
        SELECT CASE WHEN has_patch THEN try_cast(pieces[1] AS INTEGER) END AS major,
               CASE WHEN has_patch THEN try_cast(pieces[2] AS INTEGER) END AS minor,
               unnest(doc -> '$.info.participants[*]') AS entry
        FROM bodies
    )
    WHERE json_type(entry) = 'OBJECT'
)
SELECT major, minor, member.key AS key_name, entries, count(*) AS present,
       count(*) FILTER (member.type = 'NULL') AS null_values,
       regexp_full_match(member.key, 'puuid|riotIdGameName|riotIdTagline|championId|teamPosition|win|goldEarned|'
           || 'totalDamageDealtToChampions|totalHeal|kills|deaths|assists|visionScore|item[0-6]') AS is_read
FROM objects, json_each(entry) member
GROUP BY ALL
