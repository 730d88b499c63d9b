SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, change_kind,
       count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (delay > 86400) AS n_late, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay FROM sample_feed)
GROUP BY ALL
