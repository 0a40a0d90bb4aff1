-- Public address of each package of a known organisation, chosen by its organisation's qualified name.
WITH
r AS (
  SELECT site_name, position, reply_id, body FROM ckan_harvest
  WHERE endpoint = 'package_search' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, position ORDER BY reply_id) AS rn FROM r) WHERE rn = 1),
o AS (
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

),
sites AS (
  SELECT site_name, min(portal_url) AS portal_url,
         replace(lower(trim(regexp_replace(regexp_replace(replace(replace(coalesce(site_name, ''), '/n', ' '), '/r', ' '), '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' {2,}', ' ', 'g'))), ' ', '-') AS slug
  FROM (SELECT site_name, min(struct_pack(a := api_url, s := site_url, p := portal_url)).p AS portal_url FROM ckan_harvest GROUP BY site_name)
  GROUP BY site_name),
std AS (
  SELECT d.site_name, d.position, d.body, json_extract_string(body, '$.name') AS package_name, CASE WHEN json_type(body, '$.organization.name') = 'VARCHAR' THEN json_extract_string(body, '$.organization.name') END AS organization_name,
         coalesce(json_extract_string(body, '$.date_published'), json_extract_string(body, '$.metadata_created')) AS date_published,
         coalesce(json_extract_string(body, '$.refresh_rate'), json_extract_string(body, '$.update_frequency')) AS refresh_rate,
         CASE WHEN coalesce(json_extract_string(body, '$.owner_division'), '') = '' THEN CASE WHEN json_type(body, '$.organization.name') = 'VARCHAR' THEN json_extract_string(body, '$.organization.name') END ELSE json_extract_string(body, '$.owner_division') END AS owner_division,
         CASE WHEN coalesce(json_extract_string(body, '$.owner_email'), '') = '' THEN 'catalogue-loader' ELSE json_extract_string(body, '$.owner_email') END AS owner
  FROM d WHERE EXISTS (SELECT 1 FROM o WHERE o.site_name = d.site_name AND o.name = CASE WHEN json_type(d.body, '$.organization.name') = 'VARCHAR' THEN json_extract_string(d.body, '$.organization.name') END)),
urls AS (
  SELECT std.*, sites.slug, std.organization_name || '.' || sites.slug AS org_qualified_name,
         CASE WHEN (std.organization_name || '.' || sites.slug) LIKE '%toronto%' OR (std.organization_name || '.' || sites.slug) LIKE '%ontario%'
                THEN sites.portal_url || 'dataset/' || std.package_name || '/'
              WHEN (std.organization_name || '.' || sites.slug) LIKE '%canada%'
                THEN sites.portal_url || 'data/en/dataset/' || std.package_name || '/' END AS url
  FROM std JOIN sites ON sites.site_name = std.site_name)
SELECT site_name, position, url FROM urls
