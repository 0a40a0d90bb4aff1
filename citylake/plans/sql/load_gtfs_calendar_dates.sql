-- Curated service exceptions: both date forms accepted, unparseable typed fields listed in bad_fields.
WITH t AS (
  SELECT service_id AS raw_service_id, date AS raw_date, exception_type AS raw_et, extract_time,
         CASE WHEN regexp_matches(date, '^[0-9]{8}$') THEN TRY_CAST(strptime(date, '%Y%m%d') AS DATE)
              WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(date AS DATE) END AS d,
         CASE WHEN regexp_matches(trim(exception_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(exception_type) AS INTEGER) END AS et
  FROM gtfs_calendar_dates)
SELECT NULLIF(raw_service_id, '') AS service_id, d AS date, et AS exception_type, extract_time,
       list_filter([CASE WHEN raw_date <> '' AND d IS NULL THEN 'date' END,
                    CASE WHEN raw_et <> '' AND et IS NULL THEN 'exception_type' END], lambda x: x IS NOT NULL) AS bad_fields
FROM t
