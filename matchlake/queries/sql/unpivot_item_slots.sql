WITH
-- include: match_documents
SELECT seq, pos, game_mode, participantid, slot::INTEGER AS item_slot, (entry ->> ('item' || slot))::BIGINT AS itemid
FROM (SELECT seq, pos, participantid, entry, unnest(range(7)) AS slot FROM entries)
JOIN (SELECT seq, doc ->> '$.info.gameMode' AS game_mode FROM valid_matches) USING (seq)
