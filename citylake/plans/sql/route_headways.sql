-- Departures, mean and longest gap per (route, direction, stop) on service date 2024-01-15, US/Eastern.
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
days AS (SELECT CAST(d AS DATE) AS service_date FROM range(DATE '2024-01-15', DATE '2024-01-16', INTERVAL 1 DAY) t(d)),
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
times AS (
WITH st AS (
  SELECT NULLIF(trip_id, '') AS trip_id, NULLIF(stop_id, '') AS stop_id, arrival_time, departure_time,
         CASE WHEN regexp_matches(trim(stop_sequence), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(stop_sequence) AS INTEGER) END AS stop_sequence
  FROM gtfs_stop_times WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stop_times)),
s AS (
  SELECT *,
    CASE WHEN regexp_full_match(arrival_time, '([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])') THEN
      CAST(split_part(arrival_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(arrival_time, ':', 2) AS INTEGER) * 60
      + CAST(split_part(arrival_time, ':', 3) AS INTEGER) END AS a,
    CASE WHEN regexp_full_match(departure_time, '([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])') THEN
      CAST(split_part(departure_time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(departure_time, ':', 2) AS INTEGER) * 60
      + CAST(split_part(departure_time, ':', 3) AS INTEGER) END AS d,
    timezone('US/Eastern', TIMESTAMP '2024-01-15 12:00:00') - INTERVAL 12 HOUR AS base
  FROM st)
SELECT trip_id, stop_sequence, stop_id, (base + to_seconds(a)) AT TIME ZONE 'UTC' AS arrival_at,
       (base + to_seconds(d)) AT TIME ZONE 'UTC' AS departure_at, CAST(d AS INTEGER) AS departure_seconds
FROM s

),
trips AS (SELECT NULLIF(route_id, '') AS route_id, NULLIF(service_id, '') AS service_id, NULLIF(trip_id, '') AS trip_id,
                 NULLIF(direction_id, '') AS direction_id
          FROM gtfs_trips WHERE extract_time = (SELECT max(extract_time) FROM gtfs_trips)),
routes AS (SELECT NULLIF(route_id, '') AS route_id, NULLIF(route_short_name, '') AS route_short_name
           FROM gtfs_routes WHERE extract_time = (SELECT max(extract_time) FROM gtfs_routes)),
running AS (SELECT t.trip_id, r.route_short_name, t.direction_id FROM trips t JOIN routes r ON r.route_id = t.route_id
            WHERE t.service_id IN (SELECT service_id FROM services)),
dep AS (SELECT DISTINCT r.route_short_name, r.direction_id, x.stop_id, x.departure_at FROM times x JOIN running r ON r.trip_id = x.trip_id
        WHERE x.departure_at IS NOT NULL),
g AS (SELECT *, epoch(departure_at) - epoch(lag(departure_at) OVER (PARTITION BY route_short_name, direction_id, stop_id ORDER BY departure_at)) AS gap FROM dep)
SELECT route_short_name, direction_id, stop_id, count(*) AS departures, avg(gap) / 60.0 AS avg_headway_minutes, max(gap) / 60.0 AS max_headway_minutes
FROM g GROUP BY 1, 2, 3
