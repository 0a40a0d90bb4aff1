-- Per route: served and accessible stops, trips, accessible trips and bicycle trips.
WITH sp AS (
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

), tp AS (
WITH
trips AS (
  SELECT NULLIF(route_id, '') AS route_id, NULLIF(trip_id, '') AS trip_id, NULLIF(trip_headsign, '') AS trip_headsign,
         CASE WHEN regexp_matches(trim(wheelchair_accessible), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_accessible) AS INTEGER) END AS wa,
         CASE WHEN regexp_matches(trim(bikes_allowed), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(bikes_allowed) AS INTEGER) END AS ba
  FROM gtfs_trips WHERE extract_time = (SELECT max(extract_time) FROM gtfs_trips)),
st AS (SELECT NULLIF(trip_id, '') AS trip_id, NULLIF(stop_id, '') AS stop_id
       FROM gtfs_stop_times WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stop_times)),
stops AS (SELECT NULLIF(stop_id, '') AS stop_id FROM gtfs_stops WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stops)),
routes AS (SELECT NULLIF(route_id, '') AS route_id, NULLIF(route_short_name, '') AS route_short_name,
                  NULLIF(route_long_name, '') AS route_long_name
           FROM gtfs_routes WHERE extract_time = (SELECT max(extract_time) FROM gtfs_routes))
SELECT DISTINCT r.route_short_name, r.route_long_name, t.trip_id, t.trip_headsign,
       CASE t.wa WHEN 1 THEN true WHEN 2 THEN false END AS trip_wheelchair_accessible,
       CASE t.ba WHEN 1 THEN true WHEN 2 THEN false END AS trip_bikes_allowed
FROM trips t JOIN routes r ON r.route_id = t.route_id
WHERE t.trip_id IN (SELECT st.trip_id FROM st WHERE st.stop_id IN (SELECT stop_id FROM stops))

),
s AS (SELECT route_short_name, count(DISTINCT stop_code) AS stops,
             count(DISTINCT CASE WHEN stop_wheelchair_boarding THEN stop_code END) AS accessible_stops FROM sp GROUP BY 1),
t AS (SELECT route_short_name, count(DISTINCT trip_id) AS trips,
             count(DISTINCT CASE WHEN trip_wheelchair_accessible THEN trip_id END) AS accessible_trips,
             count(DISTINCT CASE WHEN trip_bikes_allowed THEN trip_id END) AS bike_trips FROM tp GROUP BY 1)
SELECT coalesce(s.route_short_name, t.route_short_name) AS route_short_name, coalesce(stops, 0) AS stops,
       coalesce(accessible_stops, 0) AS accessible_stops, coalesce(trips, 0) AS trips, coalesce(accessible_trips, 0) AS accessible_trips,
       coalesce(bike_trips, 0) AS bike_trips
FROM s FULL OUTER JOIN t ON s.route_short_name IS NOT DISTINCT FROM t.route_short_name
