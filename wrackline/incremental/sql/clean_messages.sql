-- Each different message once, with its fields cleaned.
WITH raw AS (SELECT DISTINCT ON (message_id) * FROM sample_feed)
FROM ${cleaned_raw}
