-- Routes of the newest extract with default colours and vehicle kinds.
WITH r AS (
  SELECT DISTINCT NULLIF(route_id, '') AS route_id, NULLIF(agency_id, '') AS agency_id, NULLIF(route_short_name, '') AS route_short_name,
         NULLIF(route_long_name, '') AS route_long_name, NULLIF(route_desc, '') AS route_desc, NULLIF(route_type, '') AS route_type,
         NULLIF(route_url, '') AS route_url, NULLIF(route_color, '') AS route_color, NULLIF(route_text_color, '') AS route_text_color,
         extract_time
  FROM gtfs_routes WHERE extract_time = (SELECT max(extract_time) FROM gtfs_routes))
SELECT route_id, route_short_name, coalesce(route_color, 'FFFFFF') AS route_color, coalesce(route_text_color, '000000') AS route_text_color,
       CASE route_type WHEN '0' THEN 'streetcar' WHEN '1' THEN 'subway' WHEN '2' THEN 'rail' WHEN '3' THEN 'bus' WHEN '4' THEN 'ferry' END AS vehicle
FROM r
