-- (route, stop tag) pairs of the predictions whose stop cannot reach the schedule, with the reason.
WITH
codes AS (SELECT DISTINCT NULLIF(stop_code, '') AS code FROM gtfs_stops
          WHERE extract_time = (SELECT max(extract_time) FROM gtfs_stops) AND NULLIF(stop_code, '') IS NOT NULL),
counted AS (SELECT route_id, stop_tag, count(*) AS messages FROM arrival_predictions GROUP BY route_id, stop_tag),
r AS (
  SELECT c.route_id, c.stop_tag, c.messages,
         CASE WHEN m.tag IS NULL THEN 'no_tag' WHEN m.id IS NULL THEN 'no_id'
              WHEN m.id NOT IN (SELECT code FROM codes) THEN 'unknown_code' END AS reason
  FROM counted c LEFT JOIN prediction_stops m ON m.tag = c.stop_tag)
SELECT route_id, stop_tag, reason, messages FROM r WHERE reason IS NOT NULL
