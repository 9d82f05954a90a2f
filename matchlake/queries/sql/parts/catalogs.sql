-- The latest valid version list, the valid catalogs and their entries. A malformed entry has no id.
catalog_bodies AS (
    SELECT seq, kind, catalog_version, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM catalog_responses
    WHERE status = 200
),
version_list AS (
    SELECT doc ->> '$[*]' AS versions
    FROM catalog_bodies
    WHERE kind = 'versions' AND list_distinct(json_type(doc, '$[*]')) = ['VARCHAR']
    ORDER BY seq DESC
    LIMIT 1
),
catalogs AS (
    SELECT seq, kind, catalog_version, CASE WHEN kind = 'queues' THEN doc ELSE doc -> '$.data' END AS content
    FROM catalog_bodies
    WHERE (kind = 'queues' AND json_type(doc) = 'ARRAY')
       OR (kind IN ('champions', 'items') AND json_type(doc, '$.data') = 'OBJECT')
),
catalog_entries AS (
    SELECT seq, kind, catalog_version, entry,
           json_type(e, '$.name') IN ('VARCHAR', 'NULL') AND json_type(e, '$.tags') = 'ARRAY'
               AND list_has_all(['VARCHAR'], json_type(e, '$.tags[*]')) AS has_name_and_tags,
           CASE WHEN json_type(e, '$.gold.total') LIKE '%BIGINT'
               THEN try_cast(e ->> '$.gold.total' AS INTEGER) END AS cost,
           CASE WHEN json_type(e, '$.depth') LIKE '%BIGINT' THEN try_cast(e ->> '$.depth' AS INTEGER) END AS depth,
           CASE
               WHEN kind = 'champions' AND has_name_and_tags AND json_type(e, '$.title') IN ('VARCHAR', 'NULL')
                   AND json_type(e, '$.key') = 'VARCHAR' AND regexp_full_match(e ->> '$.key', '0|[1-9][0-9]{0,17}')
                   THEN try_cast(e ->> '$.key' AS BIGINT)
               WHEN kind = 'items' AND has_name_and_tags AND regexp_full_match(entry, '0|[1-9][0-9]{0,17}')
                   AND (cost IS NOT NULL OR json_type(e, '$.gold.total') = 'NULL')
                   AND (depth IS NOT NULL OR coalesce(json_type(e, '$.depth'), 'NULL') = 'NULL')
                   THEN try_cast(entry AS BIGINT)
               WHEN kind = 'queues' AND json_type(e, '$.queueId') LIKE '%BIGINT'
                   AND json_type(e, '$.map') IN ('VARCHAR', 'NULL')
                   AND json_type(e, '$.description') IN ('VARCHAR', 'NULL')
                   THEN try_cast(e ->> '$.queueId' AS BIGINT)
           END AS id,
           e ->> '$.name' AS name, e ->> '$.title' AS title, e ->> '$.map' AS map, e ->> '$.description' AS description,
           e ->> '$.tags[*]' AS tags
    FROM (SELECT c.seq, c.kind, c.catalog_version, j.key AS entry, j.value AS e FROM catalogs c, json_each(c.content) j)
)
