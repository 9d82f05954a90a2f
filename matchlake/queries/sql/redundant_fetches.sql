WITH
-- include: match_verdicts
,
vetted AS (
    SELECT requested, body, matchid IS NOT NULL AS was_stored,
           was_stored OR seq > min(seq) FILTER (verdict = 'accepted') OVER (PARTITION BY requested) AS wasted
    FROM match_verdicts LEFT JOIN (SELECT DISTINCT matchid FROM match_participants) ON matchid = requested
    WHERE requested IS NOT NULL
)
SELECT requested AS matchid, was_stored, count(*) AS fetches, count(*) FILTER (wasted) AS redundant,
       coalesce(sum(strlen(body)) FILTER (wasted), 0)::BIGINT AS redundant_bytes,
       count(DISTINCT body) AS distinct_bodies
FROM vetted
GROUP BY ALL
HAVING redundant > 0
