WITH
-- include: match_documents
SELECT matchid, count(*) AS documents, coalesce(sum(len(participants)), 0)::BIGINT AS entries,
       min(b.received_at::DATE) AS first_day, max(b.received_at::DATE) AS last_day
FROM match_bodies b LEFT JOIN documents USING (seq)
WHERE trim(body, ' ' || chr(9) || chr(10) || chr(13)) <> ''
GROUP BY matchid
