-- One organisation entity per (portal, organisation name), named by display name.
WITH o AS (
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

), s AS (
WITH s AS (
  SELECT site_name, min(struct_pack(api_url := api_url, site_url := site_url, portal_url := portal_url)) AS p
  FROM ckan_harvest GROUP BY site_name),
c AS (
  SELECT *, replace(lower(trim(regexp_replace(
           regexp_replace(replace(replace(coalesce(site_name, ''), '/n', ' '), '/r', ' '),
                          '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'),
           ' {2,}', ' ', 'g'))), ' ', '-') AS slug
  FROM s)
SELECT site_name, slug || '@external' AS qualified_name, slug, site_name AS name, p.api_url AS api_url, p.site_url AS site_url,
       p.portal_url AS portal_url, 'catalogue-loader' AS owner
FROM c

)
SELECT o.site_name, o.name, o.name || '.' || s.slug AS qualified_name, NULLIF(o.display_name, '') AS entity_name,
       NULLIF(o.display_name, '') AS title, NULLIF(o.approval_status, '') AS approval_status, NULLIF(o.state, '') AS state,
       'Organization belongs to ' || o.site_name AS description, 'catalogue-loader' AS owner
FROM o JOIN s ON s.site_name = o.site_name
