-- Every keyed prediction against its own trip's call at its stop on the nearest date on which that trip runs,
-- from two days before the prediction's to one after (ties to the earlier departure), by brute force over all dates.
WITH keyed AS (
  SELECT * FROM (
    SELECT message_id, route_id, route_title, stop_tag, stop_title, trip_tag, is_departure, is_affected_by_layover, vehicle, block, dir_tag, branch, arriving_in_minutes, arriving_in_seconds, make_timestamp(arriving_on_epoch_time * 1000) AS arriving_on_epoch_time, make_timestamp(published_epoch_time * 1000) AS published_epoch_time, received_at, row_number() OVER (
      PARTITION BY message_id
      ORDER BY published_epoch_time DESC, received_at DESC, arriving_on_epoch_time DESC, route_id, route_title, stop_tag,
               stop_title, trip_tag, is_departure, is_affected_by_layover, vehicle, block, dir_tag, branch,
               arriving_in_minutes, arriving_in_seconds) AS k
    FROM arrival_predictions) WHERE k = 1
),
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
days AS (SELECT CAST(d AS DATE) AS service_date FROM range(DATE '2024-01-07', DATE '2024-01-24', INTERVAL 1 DAY) t(d)),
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
trips AS (SELECT NULLIF(service_id, '') AS service_id, NULLIF(trip_id, '') AS trip_id
          FROM gtfs_trips WHERE extract_time = (SELECT max(extract_time) FROM gtfs_trips)),
st AS (SELECT NULLIF(trip_id, '') AS trip_id, NULLIF(stop_id, '') AS stop_id, departure_time
       FROM gtfs_stop_times WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stop_times)
         AND regexp_full_match(departure_time, '([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])')),
stops AS (SELECT NULLIF(stop_id, '') AS stop_id, NULLIF(stop_code, '') AS stop_code FROM gtfs_stops
          WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stops) AND NULLIF(stop_code, '') IS NOT NULL),
sched AS (
  SELECT DISTINCT s.stop_code, t.trip_id, sv.service_date,
         (timezone('US/Eastern', sv.service_date + INTERVAL 12 HOUR) - INTERVAL 12 HOUR + to_seconds(
            CAST(split_part(st.departure_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(st.departure_time, ':', 2) AS INTEGER) * 60
          + CAST(split_part(st.departure_time, ':', 3) AS INTEGER))) AT TIME ZONE 'UTC' AS scheduled_at
  FROM st JOIN trips t ON t.trip_id = st.trip_id JOIN services sv ON sv.service_id = t.service_id
  JOIN stops s ON s.stop_id = st.stop_id),
p AS (
  SELECT k.message_id, k.route_id, k.stop_tag, k.trip_tag, o.trip_id, m.id AS stop_code,
         k.published_epoch_time AS published_at, k.arriving_on_epoch_time AS predicted_at
  FROM keyed k LEFT JOIN prediction_stops m ON m.tag = k.stop_tag LEFT JOIN prediction_trips o ON o.trip_tag = k.trip_tag),
n AS (
  SELECT * FROM (
    SELECT p.*, s.service_date, s.scheduled_at, row_number() OVER (
             PARTITION BY message_id ORDER BY abs(epoch_us(p.predicted_at) - epoch_us(s.scheduled_at)) NULLS LAST, s.scheduled_at, s.service_date) AS rn
    FROM p LEFT JOIN sched s ON s.trip_id = p.trip_id AND s.stop_code = p.stop_code
     AND s.service_date BETWEEN CAST(timezone('US/Eastern', p.predicted_at AT TIME ZONE 'UTC') AS DATE) - 2
                            AND CAST(timezone('US/Eastern', p.predicted_at AT TIME ZONE 'UTC') AS DATE) + 1) WHERE rn = 1),
d AS (SELECT *, CAST(round((floor(epoch(predicted_at)) - floor(epoch(scheduled_at))) / 60.0) AS BIGINT) AS delay_minutes FROM n)
SELECT message_id, route_id, stop_tag, trip_tag, trip_id, stop_code, published_at, predicted_at, service_date, scheduled_at, delay_minutes,
       CASE WHEN delay_minutes < -5 THEN 'early' WHEN delay_minutes >= 5 THEN 'delayed' WHEN delay_minutes IS NOT NULL THEN 'on-time' END AS delay_category
FROM d
