WITH
-- include: catalogs
,
measured AS (
    SELECT *, coalesce(CASE kind
        WHEN 'champions' THEN length(name) > 50 OR length(title) > 100
        WHEN 'items' THEN length(name) > 150
        ELSE length(map) > 100 OR length(description) > 500
    END, false) AS too_wide
    FROM catalog_entries
),
uses AS (SELECT seq, id, count(*) AS sound FROM measured WHERE NOT too_wide GROUP BY seq, id),
vetted AS (
    SELECT m.*, CASE
        WHEN m.id IS NULL THEN 'malformed'
        WHEN too_wide THEN 'too_wide'
        WHEN sound > 1 THEN 'duplicate_id'
        WHEN kind <> 'queues' OR m.id <> 710 THEN 'accepted'
        WHEN EXISTS (FROM uses u WHERE u.seq = m.seq AND u.id = 700 AND u.sound = 1) THEN 'superseded'
        ELSE 'remapped'
    END AS verdict
    FROM measured m LEFT JOIN uses USING (seq, id)
)
SELECT seq, entry, kind, CASE WHEN verdict = 'remapped' THEN 700 ELSE id END AS id, verdict,
       CASE WHEN kind = 'queues' OR verdict = 'malformed' THEN 0
            ELSE len(list_filter(tags, lambda tag: length(tag) > 20)) END::INTEGER AS long_tags
FROM vetted
