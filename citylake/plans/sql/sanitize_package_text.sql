-- Package notes and limitations cleaned with the loader's character whitelist and space collapsing.
WITH r AS (
  SELECT site_name, position, reply_id, body FROM ckan_harvest
  WHERE endpoint = 'package_search' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, position ORDER BY reply_id) AS rn FROM r) WHERE rn = 1)
SELECT site_name, position, trim(regexp_replace(regexp_replace(replace(replace(coalesce(json_extract_string(body, '$.notes'), ''), '/n', ' '), '/r', ' '), '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' {2,}', ' ', 'g')) AS notes_clean,
       trim(regexp_replace(regexp_replace(replace(replace(coalesce(json_extract_string(body, '$.limitations'), ''), '/n', ' '), '/r', ' '), '[^\p{L}\p{N} ./\[\]:(),;{}\-_=+$%*]', '', 'g'), ' {2,}', ' ', 'g')) AS limitations_clean
FROM d
