-- Curated stop times: text copied (empty as NULL), sequence and distance parsed, unparseable fields listed.
SELECT NULLIF(trip_id, '') AS trip_id, NULLIF(arrival_time, '') AS arrival_time, NULLIF(departure_time, '') AS departure_time, NULLIF(stop_id, '') AS stop_id, CASE WHEN regexp_matches(trim(stop_sequence), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(stop_sequence) AS INTEGER) END AS stop_sequence,
       NULLIF(stop_headsign, '') AS stop_headsign, NULLIF(pickup_type, '') AS pickup_type, NULLIF(drop_off_type, '') AS drop_off_type,
       CASE WHEN regexp_matches(trim(shape_dist_traveled), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(shape_dist_traveled) AS FLOAT) END AS shape_dist_traveled, extract_time,
       list_filter([CASE WHEN stop_sequence <> '' AND (CASE WHEN regexp_matches(trim(stop_sequence), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(stop_sequence) AS INTEGER) END) IS NULL THEN 'stop_sequence' END, CASE WHEN shape_dist_traveled <> '' AND (CASE WHEN regexp_matches(trim(shape_dist_traveled), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(shape_dist_traveled) AS FLOAT) END) IS NULL THEN 'shape_dist_traveled' END], lambda x: x IS NOT NULL) AS bad_fields
FROM gtfs_stop_times
