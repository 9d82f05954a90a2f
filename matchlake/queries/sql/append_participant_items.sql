WITH
-- include: match_documents
SELECT participantid, itemid, item_slot
FROM slots ANTI JOIN participant_items USING (participantid, item_slot)
WHERE is_latest
