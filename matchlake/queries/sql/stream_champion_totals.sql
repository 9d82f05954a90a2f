WITH
-- include: match_documents
,
added AS (
    SELECT * FROM entries ANTI JOIN match_participants USING (participantid)
    QUALIFY row_number() OVER (PARTITION BY participantid ORDER BY seq, pos DESC) = 1
)
SELECT championid, count(*) AS games, count(seq) AS new_games, count(*) FILTER (win) AS wins,
       coalesce(sum(kills), 0)::BIGINT AS kills, coalesce(sum(deaths), 0)::BIGINT AS deaths,
       coalesce(sum(assists), 0)::BIGINT AS assists
FROM (SELECT * FROM match_participants UNION ALL BY NAME SELECT * FROM added)
WHERE championid IS NOT NULL
GROUP BY championid
