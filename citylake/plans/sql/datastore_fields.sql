-- One row per field of each successful datastore schema reply.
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
