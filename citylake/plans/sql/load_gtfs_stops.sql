-- Curated stops: text copied (empty as NULL), decimal coordinates and codes parsed, unparseable fields listed.
SELECT NULLIF(stop_id, '') AS stop_id, NULLIF(stop_code, '') AS stop_code, NULLIF(stop_name, '') AS stop_name, NULLIF(stop_desc, '') AS stop_desc,
       TRY_CAST(trim(stop_lat) AS DECIMAL(8, 6)) AS stop_lat, TRY_CAST(trim(stop_lon) AS DECIMAL(9, 6)) AS stop_lon, NULLIF(zone_id, '') AS zone_id, NULLIF(stop_url, '') AS stop_url,
       CASE WHEN regexp_matches(trim(location_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(location_type) AS INTEGER) END AS location_type, NULLIF(parent_station, '') AS parent_station, NULLIF(stop_timezone, '') AS stop_timezone,
       CASE WHEN regexp_matches(trim(wheelchair_boarding), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_boarding) AS INTEGER) END AS wheelchair_boarding, extract_time,
       list_filter([CASE WHEN stop_lat <> '' AND (TRY_CAST(trim(stop_lat) AS DECIMAL(8, 6))) IS NULL THEN 'stop_lat' END, CASE WHEN stop_lon <> '' AND (TRY_CAST(trim(stop_lon) AS DECIMAL(9, 6))) IS NULL THEN 'stop_lon' END, CASE WHEN location_type <> '' AND (CASE WHEN regexp_matches(trim(location_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(location_type) AS INTEGER) END) IS NULL THEN 'location_type' END, CASE WHEN wheelchair_boarding <> '' AND (CASE WHEN regexp_matches(trim(wheelchair_boarding), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_boarding) AS INTEGER) END) IS NULL THEN 'wheelchair_boarding' END], lambda x: x IS NOT NULL) AS bad_fields
FROM gtfs_stops
