-- One typed row per (portal, organisation name) of successful organisation replies.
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
