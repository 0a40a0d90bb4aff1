-- Curated routes: every column text, the empty string as NULL, nothing trimmed.
SELECT NULLIF(route_id, '') AS route_id, NULLIF(agency_id, '') AS agency_id, NULLIF(route_short_name, '') AS route_short_name,
       NULLIF(route_long_name, '') AS route_long_name, NULLIF(route_desc, '') AS route_desc, NULLIF(route_type, '') AS route_type,
       NULLIF(route_url, '') AS route_url, NULLIF(route_color, '') AS route_color, NULLIF(route_text_color, '') AS route_text_color,
       extract_time
FROM gtfs_routes
