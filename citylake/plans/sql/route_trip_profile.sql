-- Distinct trips of each route that call at a known stop, with wheelchair and bicycle flags.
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
