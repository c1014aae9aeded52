-- One record per request with first and last arrival and delivery count.
SELECT request_id, any_value(site_code) AS site_code, any_value(channel) AS channel, any_value(sent_at) AS sent_at,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*)::BIGINT AS deliveries,
       (epoch_us(min(received_at)) - epoch_us(any_value(sent_at))) / 1e6 AS lag_seconds
FROM risk_requests GROUP BY request_id
