-- Rule violations of the newest schedule extract, exact repeats removed.
WITH
st AS (SELECT DISTINCT NULLIF(trip_id, '') AS trip_id, NULLIF(stop_id, '') AS stop_id, CASE WHEN regexp_matches(trim(stop_sequence), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(stop_sequence) AS INTEGER) END AS stop_sequence,
              NULLIF(arrival_time, '') AS a, NULLIF(departure_time, '') AS d, NULLIF(stop_headsign, '') AS h,
              NULLIF(pickup_type, '') AS pickup_type, NULLIF(drop_off_type, '') AS drop_off_type, TRY_CAST(trim(shape_dist_traveled) AS FLOAT) AS dist
       FROM gtfs_stop_times WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stop_times)),
stops AS (SELECT DISTINCT NULLIF(stop_id, '') AS stop_id, NULLIF(stop_code, '') AS c, NULLIF(stop_name, '') AS n, NULLIF(stop_desc, '') AS sd,
                 TRY_CAST(trim(stop_lat) AS DECIMAL(8, 6)) AS stop_lat, TRY_CAST(trim(stop_lon) AS DECIMAL(9, 6)) AS stop_lon, NULLIF(zone_id, '') AS z, NULLIF(stop_url, '') AS u,
                 CASE WHEN regexp_matches(trim(location_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(location_type) AS INTEGER) END AS location_type, NULLIF(parent_station, '') AS parent_station, NULLIF(stop_timezone, '') AS tz,
                 CASE WHEN regexp_matches(trim(wheelchair_boarding), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_boarding) AS INTEGER) END AS wheelchair_boarding
          FROM gtfs_stops WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stops)),
trips AS (SELECT DISTINCT NULLIF(trip_id, '') AS trip_id, NULLIF(route_id, '') AS r, NULLIF(service_id, '') AS s, NULLIF(trip_headsign, '') AS h,
                 NULLIF(trip_short_name, '') AS sn, NULLIF(direction_id, '') AS direction_id, NULLIF(block_id, '') AS b, NULLIF(shape_id, '') AS sh,
                 CASE WHEN regexp_matches(trim(wheelchair_accessible), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_accessible) AS INTEGER) END AS wa, CASE WHEN regexp_matches(trim(bikes_allowed), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(bikes_allowed) AS INTEGER) END AS ba
          FROM gtfs_trips WHERE extract_time = (SELECT max(extract_time) FROM gtfs_trips)),
routes AS (SELECT DISTINCT NULLIF(route_id, '') AS route_id, NULLIF(route_type, '') AS route_type, NULLIF(agency_id, '') AS ag,
                  NULLIF(route_short_name, '') AS sn, NULLIF(route_long_name, '') AS ln, NULLIF(route_desc, '') AS ds, NULLIF(route_url, '') AS ru,
                  NULLIF(route_color, '') AS rc, NULLIF(route_text_color, '') AS rt
           FROM gtfs_routes WHERE extract_time = (SELECT max(extract_time) FROM gtfs_routes)),
seqs AS (SELECT trip_id, stop_sequence, list_distinct(list(dist)) AS dists FROM st WHERE stop_sequence IS NOT NULL GROUP BY 1, 2),
prev AS (SELECT *, lag(dists) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS prev_dists FROM seqs),
v AS (
  SELECT 'stop_times' AS table_name, trip_id AS entity_id, stop_sequence, 'duplicate_sequence' AS rule
  FROM st WHERE stop_sequence IS NOT NULL GROUP BY trip_id, stop_sequence HAVING count(*) > 1
  UNION ALL
  SELECT 'stop_times', trip_id, stop_sequence, 'distance_not_increasing' FROM (SELECT trip_id, stop_sequence, unnest(dists) AS d, prev_dists FROM prev)
  WHERE d IS NOT NULL AND len(list_filter(prev_dists, lambda p: p IS NOT NULL AND d <= p)) > 0
  UNION ALL
  SELECT 'stop_times', trip_id, stop_sequence, 'bad_code' FROM st
  WHERE (pickup_type IS NOT NULL AND pickup_type NOT IN ('0', '1', '2', '3')) OR (drop_off_type IS NOT NULL AND drop_off_type NOT IN ('0', '1', '2', '3'))
  UNION ALL
  SELECT 'routes', route_id, NULL, 'bad_code' FROM routes
  WHERE route_type IS NOT NULL AND route_type NOT IN ('0', '1', '2', '3', '4', '5', '6', '7', '11', '12')
  UNION ALL
  SELECT 'stops', stop_id, NULL, 'bad_code' FROM stops
  WHERE (location_type IS NOT NULL AND location_type NOT IN (0, 1, 2, 3, 4)) OR (wheelchair_boarding IS NOT NULL AND wheelchair_boarding NOT IN (0, 1, 2))
  UNION ALL
  SELECT 'trips', trip_id, NULL, 'bad_code' FROM trips
  WHERE (wa IS NOT NULL AND wa NOT IN (0, 1, 2)) OR (ba IS NOT NULL AND ba NOT IN (0, 1, 2)) OR (direction_id IS NOT NULL AND direction_id NOT IN ('0', '1'))
  UNION ALL
  SELECT 'stops', stop_id, NULL, 'missing_coordinates' FROM stops
  WHERE (location_type IS NULL OR location_type IN (0, 1, 2)) AND (stop_lat IS NULL OR stop_lon IS NULL)
  UNION ALL
  SELECT 'stops', stop_id, NULL, 'parent_required' FROM stops WHERE location_type IN (2, 3, 4) AND parent_station IS NULL
  UNION ALL
  SELECT 'stops', stop_id, NULL, 'parent_forbidden' FROM stops WHERE location_type = 1 AND parent_station IS NOT NULL)
SELECT DISTINCT table_name, entity_id, CAST(stop_sequence AS INTEGER) AS stop_sequence, rule FROM v
