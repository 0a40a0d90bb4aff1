-- One entity per portal; slug = sanitised, lower-cased site name with spaces as hyphens.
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
