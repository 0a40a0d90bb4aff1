-- Curated trips: text copied (empty as NULL), flags parsed as integers, unparseable flags listed in bad_fields.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(wheelchair_accessible), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_accessible) AS INTEGER) END AS wa,
         CASE WHEN regexp_matches(trim(bikes_allowed), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(bikes_allowed) AS INTEGER) END AS ba
  FROM gtfs_trips)
SELECT NULLIF(route_id, '') AS route_id, NULLIF(service_id, '') AS service_id, NULLIF(trip_id, '') AS trip_id,
       NULLIF(trip_headsign, '') AS trip_headsign, NULLIF(trip_short_name, '') AS trip_short_name,
       NULLIF(direction_id, '') AS direction_id, NULLIF(block_id, '') AS block_id, NULLIF(shape_id, '') AS shape_id,
       wa AS wheelchair_accessible, ba AS bikes_allowed, extract_time,
       list_filter([CASE WHEN wheelchair_accessible <> '' AND wa IS NULL THEN 'wheelchair_accessible' END,
                    CASE WHEN bikes_allowed <> '' AND ba IS NULL THEN 'bikes_allowed' END], lambda x: x IS NOT NULL) AS bad_fields
FROM t
