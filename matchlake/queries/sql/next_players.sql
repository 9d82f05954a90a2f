WITH
-- include: stale
SELECT * FROM stale ORDER BY last_date_processed NULLS FIRST, puuid LIMIT 50
