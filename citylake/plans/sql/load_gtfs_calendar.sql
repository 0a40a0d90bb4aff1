-- Curated service calendar: both date forms accepted, unparseable dates listed.
SELECT NULLIF(service_id, '') AS service_id, NULLIF(monday, '') AS monday, NULLIF(tuesday, '') AS tuesday, NULLIF(wednesday, '') AS wednesday, NULLIF(thursday, '') AS thursday, NULLIF(friday, '') AS friday, NULLIF(saturday, '') AS saturday, NULLIF(sunday, '') AS sunday,
       CASE WHEN regexp_matches(start_date, '^[0-9]{8}$') THEN TRY_CAST(strptime(start_date, '%Y%m%d') AS DATE) WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(start_date AS DATE) END AS start_date, CASE WHEN regexp_matches(end_date, '^[0-9]{8}$') THEN TRY_CAST(strptime(end_date, '%Y%m%d') AS DATE) WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(end_date AS DATE) END AS end_date, extract_time,
       list_filter([CASE WHEN start_date <> '' AND (CASE WHEN regexp_matches(start_date, '^[0-9]{8}$') THEN TRY_CAST(strptime(start_date, '%Y%m%d') AS DATE) WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(start_date AS DATE) END) IS NULL THEN 'start_date' END, CASE WHEN end_date <> '' AND (CASE WHEN regexp_matches(end_date, '^[0-9]{8}$') THEN TRY_CAST(strptime(end_date, '%Y%m%d') AS DATE) WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(end_date AS DATE) END) IS NULL THEN 'end_date' END], lambda x: x IS NOT NULL) AS bad_fields
FROM gtfs_calendar
