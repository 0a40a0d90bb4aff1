-- English keywords of the provincial portal used more than five times, health and covid folded into health.
WITH r AS (
  SELECT site_name, position, reply_id, body FROM ckan_harvest
  WHERE endpoint = 'package_search' AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_name, position ORDER BY reply_id) AS rn FROM r) WHERE rn = 1),
k AS (SELECT lower(unnest(json_extract_string(body, '$.keywords.en[*]'))) AS k
      FROM d WHERE lower(site_name) LIKE '%ontario%' AND json_type(body, '$.keywords.en') = 'ARRAY'),
f AS (SELECT CASE WHEN k LIKE '%health%' OR k LIKE '%covid%' THEN 'health' ELSE k END AS keyword FROM k)
SELECT keyword, count(*) AS occurrences FROM f GROUP BY keyword HAVING count(*) > 5
