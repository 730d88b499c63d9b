SELECT *, NULL::BIGINT AS last_message_id FROM ${clean_samples} ANTI JOIN sample_feed USING (sample_id)
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, change_kind, sent_at, received_at), message_id AS last_message_id
FROM ${deciding_messages}
WHERE change_kind != 'withdraw'
