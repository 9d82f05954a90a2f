WITH
-- include: match_documents
SELECT participantid, puuid, matchid, championid, participant_role, gold_earned, damage_dealt_to_champions,
       total_healing, kills, deaths, assists, vision_score, win, seq
FROM entries ANTI JOIN match_participants USING (participantid)
QUALIFY row_number() OVER (PARTITION BY participantid ORDER BY seq DESC, pos DESC) = 1
