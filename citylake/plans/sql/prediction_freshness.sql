-- Per route: messages, distinct messages, late receipts (over 600 s) and receipt lag in seconds.
WITH t AS (
  SELECT route_id, message_id, (epoch_us(received_at) - published_epoch_time * 1000) / 1000000.0 AS lag
  FROM arrival_predictions)
SELECT route_id, count(*) AS messages, count(DISTINCT message_id) AS distinct_messages,
       count(*) FILTER (WHERE lag > 600) AS late_messages, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM t GROUP BY route_id
