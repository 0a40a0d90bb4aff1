-- The keyed predictions table after the whole stream: one row per message_id, newest write winning.
WITH keyed AS (
  SELECT * FROM (
    SELECT message_id, route_id, route_title, stop_tag, stop_title, trip_tag, is_departure, is_affected_by_layover, vehicle, block, dir_tag, branch, arriving_in_minutes, arriving_in_seconds, make_timestamp(arriving_on_epoch_time * 1000) AS arriving_on_epoch_time, make_timestamp(published_epoch_time * 1000) AS published_epoch_time, received_at, row_number() OVER (
      PARTITION BY message_id
      ORDER BY published_epoch_time DESC, received_at DESC, arriving_on_epoch_time DESC, route_id, route_title, stop_tag,
               stop_title, trip_tag, is_departure, is_affected_by_layover, vehicle, block, dir_tag, branch,
               arriving_in_minutes, arriving_in_seconds) AS k
    FROM arrival_predictions) WHERE k = 1
)
SELECT message_id, route_id, route_title, stop_tag, stop_title, trip_tag, is_departure, is_affected_by_layover, vehicle, block, dir_tag, branch, arriving_in_minutes, arriving_in_seconds, arriving_on_epoch_time, published_epoch_time FROM keyed
