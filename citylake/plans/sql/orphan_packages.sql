-- Harvested packages whose organisation is not an organisation of their portal.
WITH p AS (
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

), o AS (
WITH r AS (
  SELECT site_name, request_key, reply_id, body FROM ckan_harvest
  WHERE endpoint = 'organization_show' AND status = 200 AND json_valid(body) AND json_type(body, '$.result') = 'OBJECT'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, request_key ORDER BY reply_id) AS rn FROM r) WHERE rn = 1),
t AS (
  SELECT site_name, reply_id, json_extract_string(body, '$.result.name') AS name,
         json_extract_string(body, '$.result.display_name') AS display_name, json_extract_string(body, '$.result.title') AS title,
         json_extract_string(body, '$.result.approval_status') AS approval_status, json_extract_string(body, '$.result.state') AS state
  FROM d)
SELECT site_name, name, display_name, title, approval_status, state
FROM (SELECT *, row_number() OVER (PARTITION BY site_name, name ORDER BY reply_id) AS rn FROM t WHERE name IS NOT NULL)
WHERE rn = 1

)
SELECT site_name, position, package_name, organization_name FROM p
WHERE organization_name IS NULL OR NOT EXISTS (SELECT 1 FROM o WHERE o.site_name = p.site_name AND o.name = p.organization_name)
