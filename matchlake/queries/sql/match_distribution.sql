WITH
-- include: games
SELECT queue, floor(duration / 300)::BIGINT AS bucket, queue_name, queue_description, count(*) AS match_count,
       count(*) / sum(count(*)) OVER (PARTITION BY queue) AS queue_share
FROM matches LEFT JOIN queue_ids ON queueid = queue
GROUP BY queue, bucket, queue_name, queue_description
