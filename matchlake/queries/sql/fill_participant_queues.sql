WITH
-- include: games
,
vetted AS (
    SELECT participantid, queueid, queue, CASE
        WHEN queueid IS NOT NULL THEN 'kept'
        WHEN queue IS NULL THEN 'no_queue'
        WHEN queue NOT IN (SELECT queueid FROM queue_ids) THEN 'unknown_queue'
        ELSE 'filled'
    END AS outcome
    FROM match_participants LEFT JOIN matches USING (matchid)
)
SELECT participantid, if(outcome = 'filled', queue, queueid) AS queueid, outcome FROM vetted
