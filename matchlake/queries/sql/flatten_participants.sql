WITH
-- include: match_documents
SELECT seq, pos, participantid, puuid, matchid, championid, participant_role, gold_earned,
       damage_dealt_to_champions, total_healing, kills, deaths, assists, vision_score, win
FROM entries
