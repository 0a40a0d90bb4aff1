-- Stops of the newest extract with location type, wheelchair boarding and time zone filled from the parent and defaults.
WITH stops AS (
  SELECT DISTINCT NULLIF(stop_id, '') AS stop_id, NULLIF(stop_code, '') AS c, NULLIF(stop_name, '') AS stop_name, NULLIF(stop_desc, '') AS sd,
         TRY_CAST(trim(stop_lat) AS DECIMAL(8, 6)) AS la, TRY_CAST(trim(stop_lon) AS DECIMAL(9, 6)) AS lo, NULLIF(zone_id, '') AS z, NULLIF(stop_url, '') AS u, CASE WHEN regexp_matches(trim(location_type), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(location_type) AS INTEGER) END AS location_type,
         NULLIF(parent_station, '') AS parent_station, NULLIF(stop_timezone, '') AS stop_timezone, CASE WHEN regexp_matches(trim(wheelchair_boarding), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(wheelchair_boarding) AS INTEGER) END AS wheelchair_boarding
  FROM gtfs_stops WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stops)),
parents AS (
  SELECT stop_id AS pid, wheelchair_boarding AS pwb, stop_timezone AS ptz FROM (
    SELECT *, row_number() OVER (PARTITION BY stop_id ORDER BY stop_name NULLS LAST, wheelchair_boarding NULLS LAST, stop_timezone NULLS LAST) AS rn
    FROM stops) WHERE rn = 1)
SELECT s.stop_id, coalesce(s.location_type, 0) AS location_type, s.parent_station,
       CAST(CASE WHEN s.wheelchair_boarding IN (1, 2) THEN s.wheelchair_boarding
                 WHEN p.pid IS NOT NULL AND p.pwb IN (1, 2) THEN p.pwb
                 ELSE coalesce(s.wheelchair_boarding, 0) END AS INTEGER) AS wheelchair_boarding,
       coalesce(s.stop_timezone, CASE WHEN p.pid IS NOT NULL THEN p.ptz END, 'America/Toronto') AS stop_timezone
FROM stops s LEFT JOIN parents p ON p.pid = s.parent_station
