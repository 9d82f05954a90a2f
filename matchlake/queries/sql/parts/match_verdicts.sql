-- Every match response with status 200, and its verdict.
match_bodies AS (
    SELECT seq, received_at, matchid AS requested, body, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM api_responses
    WHERE kind = 'match' AND status = 200
),
match_keys AS (
    SELECT level, unnest(names) AS name, type
    FROM (VALUES
        ('info', ['platformId', 'gameVersion', 'gameMode'], 'string'),
        ('info', ['gameId', 'gameCreation', 'queueId'], 'bigint'),
        ('info', ['gameDuration'], 'double'),
        ('info', ['participants'], 'array'),
        ('entry', ['puuid', 'riotIdGameName', 'riotIdTagline', 'teamPosition'], 'string'),
        ('entry', ['championId', 'item0', 'item1', 'item2', 'item3', 'item4', 'item5', 'item6'], 'bigint'),
        ('entry', ['goldEarned', 'totalDamageDealtToChampions', 'totalHeal'], 'int'),
        ('entry', ['kills', 'deaths', 'assists', 'visionScore'], 'int'),
        ('entry', ['win'], 'boolean')
    ) AS declared (level, names, type)
),
match_objects AS (
    SELECT seq, 'info' AS level, doc -> '$.info' AS obj, false AS special FROM match_bodies
    UNION ALL
    SELECT seq, 'entry', unnest(doc -> '$.info.participants[*]'),
           coalesce((doc ->> '$.info.gameMode') = 'STRAWBERRY', false)
    FROM match_bodies
),
match_values AS (
    SELECT seq, name, type, special, coalesce(json_type(obj) = 'OBJECT', false) AS in_object,
           json_type(obj, '$.' || name) AS found, obj ->> ('$.' || name) AS text
    FROM match_objects JOIN match_keys USING (level)
),
match_defects AS (
    SELECT seq,
           bool_or(in_object AND found IS NULL AND NOT (special AND name LIKE 'item%')) AS missing_key,
           bool_or(NOT in_object OR NOT CASE
               WHEN type = 'array' THEN found = 'ARRAY'
               WHEN found IS NULL OR found = 'NULL' THEN true
               WHEN type = 'string' THEN found = 'VARCHAR'
               WHEN type = 'boolean' THEN found = 'BOOLEAN'
               WHEN type = 'double' THEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               WHEN type = 'bigint' THEN found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
               ELSE found IN ('BIGINT', 'UBIGINT') AND try_cast(text AS INTEGER) IS NOT NULL
           END) AS wrong_type,
           bool_or(name IN ('platformId', 'gameId', 'puuid') AND found = 'NULL') AS null_id
    FROM match_values
    GROUP BY seq
),
match_verdicts AS (
    SELECT match_bodies.*,
           CASE
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
               WHEN json_type(doc, '$.info') = 'NULL' OR (doc -> '$.info')::VARCHAR = '{}' THEN 'empty'
               WHEN json_type(doc, '$.info') IS NULL OR missing_key THEN 'missing_key'
               WHEN wrong_type THEN 'wrong_type'
               WHEN null_id THEN 'null_id'
               ELSE 'accepted'
           END AS verdict
    FROM match_bodies JOIN match_defects USING (seq)
)
