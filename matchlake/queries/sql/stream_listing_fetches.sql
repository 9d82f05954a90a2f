WITH
-- include: match_verdicts
,
-- include: listings
SELECT l.seq, l.matchid, f.seq AS fetch_seq, (epoch_us(f.received_at) - epoch_us(l.received_at)) // 1000 AS delay_ms
FROM listed l
LEFT JOIN (SELECT seq, requested, received_at FROM match_verdicts WHERE verdict = 'accepted') f
    ON f.requested = l.matchid AND f.received_at BETWEEN l.received_at AND l.received_at + INTERVAL 1 HOUR
WHERE unseen
QUALIFY row_number() OVER (PARTITION BY l.seq, l.matchid ORDER BY f.received_at, f.seq) = 1
