WITH
-- include: match_documents
,
-- include: listings
SELECT seq, 'match' AS kind, len(participants)::INTEGER AS entries FROM documents
UNION ALL
SELECT seq, 'listing', len(ids)::INTEGER FROM listings
UNION ALL
SELECT seq, kind, 1
FROM api_responses
WHERE kind = 'account' AND status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END, '$.puuid') = 'VARCHAR'
