-- Package entities per topic label and portal.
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
  FROM std JOIN sites ON sites.site_name = std.site_name),
rows AS (
  SELECT site_name, CASE WHEN json_extract_string(body, '$.id') = json_extract_string(body, '$.name') THEN json_extract_string(body, '$.title') ELSE json_extract_string(body, '$.name') END || '.' || org_qualified_name AS qualified_name, position, nullif(CASE WHEN json_extract_string(body, '$.id') = json_extract_string(body, '$.name') THEN json_extract_string(body, '$.title') ELSE json_extract_string(body, '$.name') END, '') AS entity_name,
         org_qualified_name, nullif(json_extract_string(body, '$.id'), '') AS ckan_id, nullif(json_extract_string(body, '$.title'), '') AS title, CASE WHEN regexp_full_match(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN (CAST(epoch(TRY_CAST(regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).y || '-' || regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).mo || '-' || regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).d || ' ' || coalesce(nullif(regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).h, ''), '00') || ':' || coalesce(nullif(regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).mi, ''), '00') || ':' || coalesce(nullif(regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).s, ''), '00') AS TIMESTAMP)) AS BIGINT) - CASE WHEN regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off IN ('', 'Z') THEN 0 ELSE (CASE WHEN left(regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off, 2, 2) AS INTEGER) * 3600 + CAST(substr(regexp_extract(date_published, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off, 5, 2) AS INTEGER) * 60) END) * 1000 END AS date_published,
         nullif(url, '') AS url, nullif(lower(refresh_rate), '') AS refresh_rate, nullif(owner_division, '') AS owner_division, nullif(owner, '') AS owner,
         nullif(trim(regexp_replace(regexp_replace(replace(replace(coalesce(json_extract_string(body, '$.notes'), ''), '/n', ' '), '/r', ' '), '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' {2,}', ' ', 'g')), '') AS notes, nullif(trim(regexp_replace(regexp_replace(replace(replace(coalesce(json_extract_string(body, '$.limitations'), ''), '/n', ' '), '/r', ' '), '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' {2,}', ' ', 'g')), '') AS limitations, nullif(CASE WHEN coalesce(json_extract_string(body, '$.excerpt'), '') = '' THEN json_extract_string(body, '$.notes') ELSE json_extract_string(body, '$.excerpt') END, '') AS user_description,
         nullif(trim(regexp_replace(regexp_replace(replace(replace(coalesce(CASE WHEN coalesce(json_extract_string(body, '$.excerpt'), '') = '' THEN json_extract_string(body, '$.notes') ELSE json_extract_string(body, '$.excerpt') END, ''), '/n', ' '), '/r', ' '), '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' {2,}', ' ', 'g')), '') AS description, coalesce(lower(json_extract_string(body, '$.is_retired')) = 'true', false) AS is_retired,
         nullif(json_extract_string(body, '$.owner_email'), '') AS owner_email, nullif(json_extract_string(body, '$.maintainer_email'), '') AS maintainer_email, nullif(json_extract_string(body, '$.mantainer'), '') AS mantainer,
         nullif(json_extract_string(body, '$.author'), '') AS author, nullif(json_extract_string(body, '$.author_email'), '') AS author_email, nullif(json_extract_string(body, '$.information_url'), '') AS information_url,
         nullif(json_extract_string(body, '$.license_title'), '') AS license_title, nullif(json_extract_string(body, '$.license_id'), '') AS license_id, nullif(json_extract_string(body, '$.license_url'), '') AS license_url, slug
  FROM urls),
entities AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, qualified_name ORDER BY position DESC) AS rk FROM rows) WHERE rk = 1),
pk AS (SELECT * FROM d),
topics AS (SELECT DISTINCT unnest(string_split(lower(json_extract_string(body, '$.topics')), ',')) AS t FROM pk
           WHERE lower(site_name) LIKE '%toronto%' AND json_type(body, '$.topics') = 'VARCHAR'),
kw AS (SELECT CASE WHEN k LIKE '%health%' OR k LIKE '%covid%' THEN 'health' ELSE k END AS k FROM (
         SELECT lower(unnest(json_extract_string(body, '$.keywords.en[*]'))) AS k FROM pk
         WHERE lower(site_name) LIKE '%ontario%' AND json_type(body, '$.keywords.en') = 'ARRAY')),
freq AS (SELECT k FROM kw GROUP BY k HAVING count(*) > 5),
vocab AS (SELECT DISTINCT replace(t, ' ', '_') AS tag FROM (SELECT t FROM topics UNION ALL SELECT k FROM freq)),
cand AS (
  SELECT site_name, position, unnest(string_split(replace(lower(CASE WHEN json_type(body, '$.topics') = 'VARCHAR' THEN json_extract_string(body, '$.topics') END), ' ', '_'), ',')) AS c FROM pk WHERE CASE WHEN json_type(body, '$.topics') = 'VARCHAR' THEN json_extract_string(body, '$.topics') END IS NOT NULL
  UNION ALL
  SELECT site_name, position, CASE WHEN k LIKE '%health%' OR k LIKE '%covid%' THEN 'health' ELSE k END FROM (
    SELECT site_name, position, replace(lower(unnest(json_extract_string(body, '$.keywords.en[*]'))), ' ', '_') AS k FROM pk
    WHERE json_type(body, '$.keywords.en') = 'ARRAY')),
hits AS (SELECT site_name, position, list_sort(list_distinct(list(c))) AS topics FROM cand WHERE c IN (SELECT tag FROM vocab) GROUP BY 1, 2),
ptopics AS (SELECT pk.site_name, pk.position, coalesce(h.topics, []) AS topics FROM pk LEFT JOIN hits h ON h.site_name = pk.site_name AND h.position = pk.position),
lab AS (
  SELECT e.site_name, e.qualified_name,
         CASE WHEN len(coalesce(t.topics, [])) > 0 THEN list_concat([CASE WHEN e.is_retired THEN 'RETIRED' ELSE 'ACTIVE' END, 'EXTERNAL'], coalesce(t.topics, [])) ELSE [] END AS ls
  FROM entities e LEFT JOIN ptopics t ON t.site_name = e.site_name AND t.position = e.position)
SELECT site_name, label AS topic, count(DISTINCT qualified_name) AS packages FROM (SELECT DISTINCT site_name, qualified_name, unnest(ls) AS label FROM lab) WHERE label IN (SELECT tag FROM vocab) AND label NOT IN ('topic', 'EXTERNAL', 'status', 'RETIRED', 'ACTIVE') GROUP BY 1, 2
