FROM ${clean_messages}
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY sent_at DESC, message_id DESC) = 1
