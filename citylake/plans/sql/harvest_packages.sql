-- One row per (portal, listing position) of successful package replies whose body is a JSON object.
WITH r AS (
  SELECT site_name, position, reply_id, body FROM ckan_harvest
  WHERE endpoint = 'package_search' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, position ORDER BY reply_id) AS rn FROM r) WHERE rn = 1)
SELECT site_name, position,
       CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS package_id,
       CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS package_name,
       CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN json_extract_string(body, '$.title') END AS title,
       CASE WHEN json_type(body, '$.organization.name') = 'VARCHAR' THEN json_extract_string(body, '$.organization.name') END AS organization_name,
       CAST(CASE WHEN json_type(body, '$.resources') = 'ARRAY' THEN json_array_length(body, '$.resources') ELSE 0 END AS INTEGER) AS resource_count
FROM d
