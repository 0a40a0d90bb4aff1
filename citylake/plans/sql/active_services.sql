-- Services running on each date from 2024-01-08 to 2024-01-21: weekday calendars plus additions, minus removals.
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
days AS (SELECT CAST(d AS DATE) AS service_date FROM range(DATE '2024-01-08', DATE '2024-01-22', INTERVAL 1 DAY) t(d)),
by_cal AS (
  SELECT days.service_date, cal.service_id FROM cal JOIN days ON days.service_date BETWEEN cal.start_date AND cal.end_date
  WHERE (CASE isodow(days.service_date) WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday WHEN 4 THEN thursday
         WHEN 5 THEN friday WHEN 6 THEN saturday ELSE sunday END) = '1'),
added AS (SELECT d AS service_date, service_id FROM cd WHERE et = 1 AND d IN (SELECT service_date FROM days)),
removed AS (SELECT d AS service_date, service_id FROM cd WHERE et = 2)
SELECT DISTINCT service_date, service_id FROM (SELECT * FROM by_cal UNION ALL SELECT * FROM added) u
WHERE service_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM removed r WHERE r.service_date = u.service_date AND r.service_id = u.service_id)
