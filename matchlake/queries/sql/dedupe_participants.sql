WITH
-- include: match_documents
SELECT participantid, seq, pos, puuid, matchid, championid, participant_role, gold_earned,
       damage_dealt_to_champions, total_healing, kills, deaths, assists, vision_score, win
FROM entries
QUALIFY row_number() OVER (PARTITION BY participantid ORDER BY seq DESC, pos DESC) = 1
