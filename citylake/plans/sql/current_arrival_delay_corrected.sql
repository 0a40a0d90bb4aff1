-- Corrected delay board at 2024-01-15 17:00 UTC: late vehicles have positive delay.
WITH
s AS (
WITH
services AS (
WITH
cal AS (
  SELECT NULLIF(service_id, '') AS service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
         CASE WHEN regexp_matches(start_date, '^[0-9]{8}$') THEN TRY_CAST(strptime(start_date, '%Y%m%d') AS DATE)
              WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(start_date AS DATE) END AS start_date,
         CASE WHEN regexp_matches(end_date, '^[0-9]{8}$') THEN TRY_CAST(strptime(end_date, '%Y%m%d') AS DATE)
              WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(end_date AS DATE) END AS end_date
  FROM gtfs_calendar WHERE extract_time = (SELECT max(extract_time) FROM gtfs_calendar)),
cd AS (
  SELECT NULLIF(service_id, '') AS service_id,
         CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN TRY_CAST(strptime(date, '%Y%m%d') AS DATE)
              WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date AS DATE) END AS d,
         CASE WHEN regexp_matches(trim(exception_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(exception_type) AS INTEGER) END AS et
  FROM gtfs_calendar_dates WHERE extract_time = (SELECT max(extract_time) FROM gtfs_calendar_dates)),
days AS (SELECT CAST(d AS DATE) AS service_date FROM range(DATE '2024-01-14', DATE '2024-01-16', INTERVAL 1 DAY) t(d)),
by_cal AS (
  SELECT days.service_date, cal.service_id FROM cal JOIN days ON days.service_date BETWEEN cal.start_date AND cal.end_date
  WHERE (CASE isodow(days.service_date) WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday WHEN 4 THEN thursday
         WHEN 5 THEN friday WHEN 6 THEN saturday ELSE sunday END) = '1'),
added AS (SELECT d AS service_date, service_id FROM cd WHERE et = 1 AND d IN (SELECT service_date FROM days)),
removed AS (SELECT d AS service_date, service_id FROM cd WHERE et = 2)
SELECT DISTINCT service_date, service_id FROM (SELECT * FROM by_cal UNION ALL SELECT * FROM added) u
WHERE service_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM removed r WHERE r.service_date = u.service_date AND r.service_id = u.service_id)

),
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
calls AS (
  SELECT trip_id, stop_id, stop_sequence,
         CAST(regexp_extract(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 1) AS INTEGER) * 3600
       + CAST(regexp_extract(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 2) AS INTEGER) * 60
       + CAST(regexp_extract(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$', 3) AS INTEGER) AS secs
  FROM st WHERE regexp_matches(departure_time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$')),
timed AS (
  SELECT c.*, t.route_id, t.direction_id, t.trip_headsign, sv.service_date,
         (timezone('US/Eastern', sv.service_date + INTERVAL 12 HOUR) - INTERVAL 12 HOUR + to_seconds(c.secs)) AT TIME ZONE 'UTC' AS scheduled_at_utc_time
  FROM calls c JOIN trips t ON t.trip_id = c.trip_id JOIN services sv ON sv.service_id = t.service_id),
rows AS (
  SELECT r.route_short_name, r.route_long_name, x.direction_id, x.trip_headsign, s.stop_code, s.stop_name, x.stop_sequence,
         x.scheduled_at_utc_time, s.stop_lon AS longitude, s.stop_lat AS latitude,
         CASE r.route_type WHEN '0' THEN 'streetcar' WHEN '1' THEN 'subway' WHEN '3' THEN 'bus' END AS route_type,
         x.trip_id, x.stop_id, x.service_date
  FROM timed x JOIN stops s ON s.stop_id = x.stop_id JOIN routes r ON r.route_id = x.route_id
  WHERE x.scheduled_at_utc_time >= TIMESTAMP '2024-01-15 17:00:00'),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY route_short_name, direction_id, stop_code
    ORDER BY scheduled_at_utc_time, trip_id, stop_sequence NULLS LAST, stop_id, service_date, trip_headsign NULLS LAST,
             stop_name NULLS LAST, route_long_name NULLS LAST, route_type NULLS LAST, longitude NULLS LAST, latitude NULLS LAST) AS rownumber
  FROM rows)
SELECT route_short_name, route_long_name, direction_id, trip_headsign, stop_code, stop_name, stop_sequence,
       scheduled_at_utc_time, longitude, latitude, route_type, CAST(rownumber AS INTEGER) AS rownumber, service_date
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
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, stop_tag, trip_tag ORDER BY published_epoch_time DESC, received_at DESC, message_id) AS n
    FROM keyed) WHERE n = 1),
p AS (
  SELECT *, make_timestamp(arriving_on_epoch_time * 1000) AS arrival, make_timestamp(published_epoch_time * 1000) AS published
  FROM newest),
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
       CAST(round((ps - ss) / 60.0) AS BIGINT) AS delay_minutes,
       CAST(round((ps - a) / 60.0) AS BIGINT) AS arriving_in_minutes,
       latitude, longitude,
       timezone('US/Eastern', published_epoch_time AT TIME ZONE 'UTC') AS published_local_time,
       CASE WHEN round((ps - ss) / 60.0) < -5 THEN 'early' WHEN round((ps - ss) / 60.0) >= 5 THEN 'delayed' ELSE 'on-time' END AS delay_category
FROM j
