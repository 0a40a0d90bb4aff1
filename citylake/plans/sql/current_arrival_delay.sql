-- Delay board at 2024-01-15 17:00 UTC: next predicted arrival against next scheduled departure, the reporting view's sign (scheduled minus predicted).
WITH
s AS (
WITH
trips AS (
  SELECT NULLIF(route_id, '') AS route_id, NULLIF(service_id, '') AS service_id, NULLIF(trip_id, '') AS trip_id,
         NULLIF(trip_headsign, '') AS trip_headsign, NULLIF(direction_id, '') AS direction_id
  FROM gtfs_trips WHERE extract_time = (SELECT max(extract_time) FROM gtfs_trips)),
st AS (
  SELECT NULLIF(trip_id, '') AS trip_id, NULLIF(stop_id, '') AS stop_id, departure_time,
         CASE WHEN regexp_matches(trim(stop_sequence), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(stop_sequence) AS INTEGER) END AS stop_sequence
  FROM gtfs_stop_times WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stop_times)),
stops AS (
  SELECT NULLIF(stop_id, '') AS stop_id, NULLIF(stop_code, '') AS stop_code, NULLIF(stop_name, '') AS stop_name,
         TRY_CAST(trim(stop_lat) AS DECIMAL(8, 6)) AS stop_lat, TRY_CAST(trim(stop_lon) AS DECIMAL(9, 6)) AS stop_lon
  FROM gtfs_stops WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stops)),
routes AS (
  SELECT NULLIF(route_id, '') AS route_id, NULLIF(route_short_name, '') AS route_short_name,
         NULLIF(route_long_name, '') AS route_long_name, NULLIF(route_type, '') AS route_type
  FROM gtfs_routes WHERE extract_time = (SELECT max(extract_time) FROM gtfs_routes)),
clock AS (
  SELECT TIMESTAMP '2024-01-15 17:00:00' AS as_of,
         CAST(timezone('US/Eastern', TIMESTAMP '2024-01-15 17:00:00' AT TIME ZONE 'UTC') AS DATE) AS today),
calls AS (
  SELECT st.trip_id, st.stop_id, st.stop_sequence,
         timezone('US/Eastern', clock.today + to_seconds(
             CAST(regexp_extract(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 1) AS INTEGER) * 3600
           + CAST(regexp_extract(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 2) AS INTEGER) * 60
           + CAST(regexp_extract(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 3) AS INTEGER)))
           AT TIME ZONE 'UTC' AS scheduled_at_utc_time
  FROM st, clock
  WHERE regexp_matches(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$')
    AND CAST(regexp_extract(departure_time, '^([0-9]{1,2}):', 1) AS INTEGER) < 24),
rows AS (
  SELECT r.route_short_name, r.route_long_name, t.direction_id, t.trip_headsign, s.stop_code, s.stop_name,
         c.stop_sequence, c.scheduled_at_utc_time, s.stop_lon AS longitude, s.stop_lat AS latitude,
         CASE r.route_type WHEN '0' THEN 'streetcar' WHEN '1' THEN 'subway' WHEN '3' THEN 'bus' END AS route_type,
         t.trip_id, c.stop_id
  FROM calls c
  JOIN trips t ON t.trip_id = c.trip_id
  JOIN stops s ON s.stop_id = c.stop_id
  JOIN routes r ON r.route_id = t.route_id, clock
  WHERE c.scheduled_at_utc_time >= clock.as_of
    AND t.service_id = CASE dayofweek(clock.today) WHEN 6 THEN '2' WHEN 0 THEN '3' ELSE '1' END),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY route_short_name, direction_id, stop_code
    ORDER BY scheduled_at_utc_time, trip_id, stop_sequence NULLS LAST, stop_id, trip_headsign NULLS LAST,
             stop_name NULLS LAST, route_long_name NULLS LAST, route_type NULLS LAST, longitude NULLS LAST, latitude NULLS LAST) AS rownumber
  FROM rows)
SELECT route_short_name, route_long_name, direction_id, trip_headsign, stop_code, stop_name, stop_sequence,
       scheduled_at_utc_time, longitude, latitude, route_type, CAST(rownumber AS INTEGER) AS rownumber
FROM ranked WHERE rownumber = 1

),
p AS (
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

),
j AS (
  SELECT p.route_short_name, p.stop_tag, s.stop_code, s.direction_id, p.stop_name, s.trip_headsign,
         s.scheduled_at_utc_time, p.arriving_on_epoch_time, p.published_epoch_time, s.stop_sequence, s.latitude, s.longitude,
         CAST(floor(epoch(s.scheduled_at_utc_time)) AS BIGINT) AS ss,
         CAST(floor(epoch(p.arriving_on_epoch_time)) AS BIGINT) AS ps,
         CAST(floor(epoch(TIMESTAMP '2024-01-15 17:00:00')) AS BIGINT) AS a
  FROM p JOIN s ON p.route_short_name = s.route_short_name AND p.stop_id = s.stop_code)
SELECT route_short_name, stop_tag, stop_code, direction_id, stop_name, trip_headsign,
       timezone('US/Eastern', scheduled_at_utc_time AT TIME ZONE 'UTC') AS scheduled_at_local_time,
       timezone('US/Eastern', arriving_on_epoch_time AT TIME ZONE 'UTC') AS predicted_at_local_time,
       stop_sequence,
       CAST(round((ss - ps) / 60.0) AS BIGINT) AS delay_minutes,
       CAST(round((ps - a) / 60.0) AS BIGINT) AS arriving_in_minutes,
       latitude, longitude,
       timezone('US/Eastern', published_epoch_time AT TIME ZONE 'UTC') AS published_local_time,
       CASE WHEN round((ss - ps) / 60.0) < -5 THEN 'early' WHEN round((ss - ps) / 60.0) >= 5 THEN 'delayed' ELSE 'on-time' END AS delay_category
FROM j
