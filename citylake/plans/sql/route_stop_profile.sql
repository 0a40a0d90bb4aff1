-- Distinct stops served by each route, newest extracts, with wheelchair boarding and position.
WITH
trips AS (SELECT NULLIF(route_id, '') AS route_id, NULLIF(trip_id, '') AS trip_id
          FROM gtfs_trips WHERE extract_time = (SELECT max(extract_time) FROM gtfs_trips)),
st AS (SELECT NULLIF(trip_id, '') AS trip_id, NULLIF(stop_id, '') AS stop_id
       FROM gtfs_stop_times WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stop_times)),
stops AS (
  SELECT NULLIF(stop_id, '') AS stop_id, NULLIF(stop_code, '') AS stop_code, NULLIF(stop_name, '') AS stop_name,
         TRY_CAST(trim(stop_lat) AS DECIMAL(8, 6)) AS stop_lat, TRY_CAST(trim(stop_lon) AS DECIMAL(9, 6)) AS stop_lon,
         CASE WHEN regexp_matches(trim(wheelchair_boarding), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_boarding) AS INTEGER) END AS wb
  FROM gtfs_stops WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stops)),
routes AS (SELECT NULLIF(route_id, '') AS route_id, NULLIF(route_short_name, '') AS route_short_name,
                  NULLIF(route_long_name, '') AS route_long_name
           FROM gtfs_routes WHERE extract_time = (SELECT max(extract_time) FROM gtfs_routes))
SELECT DISTINCT r.route_short_name, r.route_long_name, s.stop_code, s.stop_name,
       CASE s.wb WHEN 1 THEN true WHEN 2 THEN false END AS stop_wheelchair_boarding,
       s.stop_lon AS longitude, s.stop_lat AS latitude
FROM st JOIN trips t ON t.trip_id = st.trip_id JOIN stops s ON s.stop_id = st.stop_id JOIN routes r ON r.route_id = t.route_id
