WITH ratios AS (
    SELECT participant_role, puuid, count(*) AS games, (sum(kills) + sum(assists)) / greatest(sum(deaths), 1) AS kda
    FROM match_participants
    WHERE puuid IS NOT NULL AND kills IS NOT NULL AND deaths IS NOT NULL AND assists IS NOT NULL
        AND participant_role <> ''
    GROUP BY participant_role, puuid
)
SELECT *, rank() OVER (PARTITION BY participant_role ORDER BY kda DESC) AS role_rank,
       cume_dist() OVER (PARTITION BY participant_role ORDER BY kda) AS percentile
FROM ratios
