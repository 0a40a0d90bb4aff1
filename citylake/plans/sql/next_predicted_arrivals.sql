-- Soonest predicted arrival per (route, prediction stop) at 2024-01-15 17:00 UTC, from the keyed predictions.
WITH
keyed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY message_id
      ORDER BY published_epoch_time DESC, received_at DESC, arriving_on_epoch_time DESC, route_id, route_title, stop_tag,
               stop_title, trip_tag, is_departure, is_affected_by_layover, vehicle, block, dir_tag, branch,
               arriving_in_minutes, arriving_in_seconds) AS k
    FROM arrival_predictions) WHERE k = 1),
p AS (
  SELECT *, make_timestamp(arriving_on_epoch_time * 1000) AS arrival, make_timestamp(published_epoch_time * 1000) AS published
  FROM keyed),
soonest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, stop_tag ORDER BY arrival, published DESC, message_id) AS rownumber
    FROM p WHERE arrival >= TIMESTAMP '2024-01-15 17:00:00' AND route_id = branch) WHERE rownumber = 1)
SELECT m.id AS stop_id, s.route_id AS route_short_name, s.route_title AS route_long_name, s.stop_tag,
       s.stop_title AS stop_name, s.trip_tag, s.vehicle AS vehicle_number, s.arrival AS arriving_on_epoch_time,
       s.published AS published_epoch_time, s.arriving_in_minutes, s.arriving_in_seconds,
       CAST(s.rownumber AS INTEGER) AS rownumber, m.tag, m.id, m.longitude, m.latitude, m.name
FROM soonest s JOIN prediction_stops m ON s.stop_tag = m.tag
WHERE m.id IS NOT NULL
