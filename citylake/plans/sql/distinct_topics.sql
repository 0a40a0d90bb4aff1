-- Distinct lower-cased topics of the city portal's packages, split on commas without trimming.
WITH r AS (
  SELECT site_name, position, reply_id, body FROM ckan_harvest
  WHERE endpoint = 'package_search' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, position ORDER BY reply_id) AS rn FROM r) WHERE rn = 1)
SELECT DISTINCT unnest(string_split(lower(json_extract_string(body, '$.topics')), ',')) AS topic
FROM d WHERE lower(site_name) LIKE '%toronto%' AND json_type(body, '$.topics') = 'VARCHAR'
