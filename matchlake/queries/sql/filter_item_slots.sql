WITH
-- include: match_documents
SELECT seq, pos, participantid, item_slot, itemid FROM slots
