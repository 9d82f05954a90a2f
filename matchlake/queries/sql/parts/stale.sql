-- The players who are due for a refresh on 2024-02-01.
stale AS (SELECT * FROM players WHERE last_date_processed IS NULL OR last_date_processed < DATE '2024-01-22')
