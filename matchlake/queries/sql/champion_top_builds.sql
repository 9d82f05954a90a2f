WITH builds AS (
    SELECT participantid, array_to_string(list(DISTINCT itemid ORDER BY itemid), ',') AS build
    FROM participant_items JOIN game_items USING (itemid)
    WHERE item_depth >= 3
    GROUP BY participantid
),
played AS (
    SELECT championid, build, count(*) AS games, count(*) FILTER (win) AS wins
    FROM builds JOIN match_participants USING (participantid)
    WHERE championid IS NOT NULL
    GROUP BY ALL
)
SELECT championid, (row_number() OVER (PARTITION BY championid ORDER BY games DESC, wins DESC,
       build))::INTEGER AS build_rank,
       build, games, wins
FROM played
QUALIFY build_rank <= 3
