-- Ordered field list of each datastore resource entity with a schema reply, without _id.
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
  FROM entities e LEFT JOIN ptopics t ON t.site_name = e.site_name AND t.position = e.position),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, license_id ORDER BY position DESC) AS lk FROM rows WHERE license_id IS NOT NULL) WHERE lk = 1),
licenses AS (
SELECT site_name, license_id || '.' || slug AS qualified_name, license_id AS ckan_id, license_title AS name, license_url AS url,
       qualified_name AS package_qualified_name
FROM last
),
orgents AS (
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
),
s AS (
WITH r AS (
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
known AS (
  SELECT d.* FROM d
  WHERE json_type(body, '$.organization.name') = 'VARCHAR'
    AND EXISTS (SELECT 1 FROM o WHERE o.site_name = d.site_name AND o.name = json_extract_string(d.body, '$.organization.name'))),
res AS (
  SELECT site_name, position, unnest(json_extract(body, '$.resources[*]')) AS r,
         generate_subscripts(json_extract(body, '$.resources[*]'), 1) - 1 AS resource_index
  FROM known WHERE json_type(body, '$.resources') = 'ARRAY'),
t AS (
  SELECT site_name, position, CAST(resource_index AS INTEGER) AS resource_index,
         json_extract_string(r, '$.id') AS resource_id, json_extract_string(r, '$.name') AS name,
         json_extract_string(r, '$.url') AS url, json_extract_string(r, '$.format') AS format,
         coalesce(lower(regexp_replace(json_extract_string(r, '$.datastore_active'), '^\s+|\s+$', '', 'g')) = 'true', false) AS is_datastore,
         json_extract_string(r, '$.datastore_resource_id') AS datastore_resource_id,
         json_extract_string(r, '$.last_modified') AS last_modified, json_extract_string(r, '$.created') AS created
  FROM res)
SELECT site_name, row_number() OVER (PARTITION BY site_name ORDER BY position, NOT is_datastore, resource_index) AS seq,
       position, resource_index, resource_id, name, url, format, is_datastore, datastore_resource_id, last_modified, created
FROM t WHERE coalesce(name, '') <> '' AND coalesce(url, '') <> ''

),
frows AS (SELECT site_name, seq, resource_id, NULLIF(datastore_resource_id, '') AS ds, format, url FROM s),
fcand AS (SELECT r.site_name, r.seq, t.seq AS cseq FROM frows r JOIN frows t
         ON t.site_name = r.site_name AND t.resource_id = r.ds AND t.seq < r.seq),
st0 AS (SELECT site_name, seq, CASE WHEN NOT EXISTS (SELECT 1 FROM fcand c WHERE c.site_name = frows.site_name AND c.seq = frows.seq) THEN true END AS u
        FROM frows),
st1 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st0 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st0 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
st2 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st1 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st1 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
st3 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st2 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st2 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
st4 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st3 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st3 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
st5 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st4 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st4 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
st6 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st5 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st5 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
st7 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st6 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st6 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
st8 AS (
  SELECT p.site_name, p.seq, coalesce(p.u, d.nu) AS u FROM st7 p LEFT JOIN (
    SELECT c.site_name, c.seq,
           CASE WHEN bool_or(coalesce(x.u, false)) THEN false WHEN bool_and(x.u IS NOT NULL) THEN true END AS nu
    FROM fcand c JOIN st7 x ON x.site_name = c.site_name AND x.seq = c.cseq GROUP BY 1, 2) d
  ON d.site_name = p.site_name AND d.seq = p.seq),
fin AS (SELECT * FROM st8),
tgt AS (SELECT c.site_name, c.seq, max(c.cseq) AS target FROM fcand c JOIN fin x ON x.site_name = c.site_name AND x.seq = c.cseq AND x.u GROUP BY 1, 2),
folded AS (SELECT f.site_name, f.seq, t.target FROM fin f JOIN tgt t ON t.site_name = f.site_name AND t.seq = f.seq WHERE NOT f.u),
copies AS (
  SELECT fo.site_name, fo.target AS seq,
         list(struct_pack(format := lower(r.format), url := r.url, ckan_id := r.resource_id) ORDER BY fo.seq) AS cached
  FROM folded fo JOIN frows r ON r.site_name = fo.site_name AND r.seq = fo.seq GROUP BY 1, 2),
fold AS (
  SELECT r.site_name, r.seq, r.resource_id, coalesce(c.cached, []) AS cached_resources
  FROM frows r JOIN fin f ON f.site_name = r.site_name AND f.seq = r.seq AND f.u
  LEFT JOIN copies c ON c.site_name = r.site_name AND c.seq = r.seq),
res_rows AS (
  SELECT sp.*, f.cached_resources, e.qualified_name AS package_qualified_name, e.entity_name AS pen, e.owner AS powner,
         CASE WHEN sp.is_datastore THEN 'ckan_datastore_resource' ELSE 'ckan_resource' END AS type_name,
         sp.name || '.' || e.qualified_name AS qn
  FROM s sp JOIN fold f ON f.site_name = sp.site_name AND f.seq = sp.seq
  JOIN entities e ON e.site_name = sp.site_name AND e.position = sp.position),
res_one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, type_name, qn ORDER BY seq DESC) AS rq FROM res_rows) WHERE rq = 1),
fields AS (
WITH r AS (
  SELECT site_name, request_key, reply_id, status, body FROM ckan_harvest
  WHERE endpoint = 'datastore_search' AND json_valid(body)),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, request_key ORDER BY reply_id) AS rn FROM r) WHERE rn = 1),
ok AS (SELECT site_name, request_key, json_extract(body, '$.result.fields[*]') AS fields FROM d
       WHERE status = 200 AND json_type(body, '$.result.fields') = 'ARRAY'),
f AS (SELECT site_name, request_key, unnest(fields) AS f, generate_subscripts(fields, 1) AS ordinal FROM ok)
SELECT site_name, request_key AS resource_id, CAST(ordinal AS INTEGER) AS ordinal,
       json_extract_string(f, '$.id') AS field_id, json_extract_string(f, '$.type') AS field_type,
       json_extract_string(f, '$.info.notes') AS notes
FROM f
),
dd AS (
  SELECT ro.site_name, ro.qn AS qualified_name, ro.resource_id,
         coalesce(list(struct_pack(name := fl.field_id,
                                   description := CASE WHEN fl.notes IS NOT NULL AND fl.notes <> '' THEN trim(regexp_replace(regexp_replace(replace(replace(coalesce(fl.notes, ''), '/n', ' '), '/r', ' '), '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' {2,}', ' ', 'g')) ELSE 'Belongs to ' || ro.qn END,
                                   data_type := fl.field_type) ORDER BY fl.ordinal) FILTER (WHERE fl.field_id IS DISTINCT FROM '_id'), []) AS data_dictionary
  FROM res_one ro JOIN fields fl ON fl.site_name = ro.site_name AND fl.resource_id = ro.resource_id
  WHERE ro.type_name = 'ckan_datastore_resource' GROUP BY 1, 2, 3),
resents AS (
  SELECT ro.site_name, ro.type_name, ro.qn AS qualified_name, ro.resource_id AS ckan_id, 'datastore' AS format, ro.url,
         ro.is_datastore AS datastore_active, CASE WHEN regexp_full_match(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$') THEN (CAST(epoch(TRY_CAST(regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).y || '-' || regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).mo || '-' || regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).d || ' ' || coalesce(nullif(regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).h, ''), '00') || ':' || coalesce(nullif(regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).mi, ''), '00') || ':' || coalesce(nullif(regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).s, ''), '00') AS TIMESTAMP)) AS BIGINT) - CASE WHEN regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off IN ('', 'Z') THEN 0 ELSE (CASE WHEN left(regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off, 2, 2) AS INTEGER) * 3600 + CAST(substr(regexp_extract(coalesce(ro.last_modified, ro.created), '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$', ['y', 'mo', 'd', 'h', 'mi', 's', 'off']).off, 5, 2) AS INTEGER) * 60) END) * 1000 END AS last_modified,
         'Belongs to ' || ro.pen AS description, ro.powner AS owner, ro.package_qualified_name,
         CASE WHEN ro.type_name = 'ckan_datastore_resource' THEN dd.data_dictionary END AS data_dictionary,
         CASE WHEN ro.type_name = 'ckan_datastore_resource' AND len(ro.cached_resources) > 0 THEN ro.cached_resources END AS cached_resources
  FROM res_one ro LEFT JOIN dd ON dd.site_name = ro.site_name AND dd.qualified_name = ro.qn AND ro.type_name = 'ckan_datastore_resource'),
sitents AS (SELECT site_name, slug || '@external' AS qualified_name, site_name AS name FROM sites),
pkglabels AS (SELECT DISTINCT site_name, qualified_name, unnest(ls) AS label FROM lab),
reslabels AS (
  SELECT DISTINCT r.site_name, r.type_name, r.qualified_name, l.label
  FROM resents r JOIN pkglabels l ON l.site_name = r.site_name AND l.qualified_name = r.package_qualified_name)
SELECT site_name, qualified_name, resource_id, data_dictionary FROM dd
