WITH states AS (
  SELECT *, true AS is_present, NULL::TIMESTAMPTZ AS valid_from FROM ${clean_samples}
  UNION ALL BY NAME
  SELECT * EXCLUDE (message_id, change_kind, sent_at, received_at), change_kind != 'withdraw' AS is_present,
         sent_at AS valid_from
  FROM ${clean_messages}
  QUALIFY message_id = max(message_id) OVER (PARTITION BY sample_id, sent_at)
),
contents AS (
  SELECT *, if(is_present, struct_pack(*COLUMNS(* EXCLUDE (sample_id, is_present, valid_from))), NULL) AS content
  FROM states
),
changes AS (
  FROM contents QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY sample_id ORDER BY valid_from NULLS FIRST)
),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY sample_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM changes)
SELECT sample_id, row_number() OVER (PARTITION BY sample_id ORDER BY valid_from NULLS FIRST)::INT AS version_no,
       valid_from, valid_to, unnest(content)
FROM periods
WHERE is_present
