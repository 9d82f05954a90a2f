WITH
-- include: games
,
activity AS (SELECT DISTINCT puuid, month, min(month) OVER (PARTITION BY puuid) AS cohort FROM games),
cohorts AS (SELECT cohort, count(DISTINCT puuid) AS cohort_size FROM activity GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, count(*) AS active_players, cohort_size,
       count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort)
GROUP BY cohort, month, cohort_size
