-- Prediction messages with epoch milliseconds as instants; every row kept.
SELECT message_id, route_id, route_title, stop_tag, stop_title, trip_tag, is_departure, is_affected_by_layover, vehicle, block, dir_tag, branch, arriving_in_minutes, arriving_in_seconds, make_timestamp(arriving_on_epoch_time * 1000) AS arriving_on_epoch_time, make_timestamp(published_epoch_time * 1000) AS published_epoch_time, received_at FROM arrival_predictions
