-- Minutes and calories per heart-rate zone per user and day, from the newest reply for that day.
WITH d AS (
  SELECT userID AS "userID", requestTimestamp AS req, unnest(activitiesHeart) AS a
  FROM heart_rate_responses WHERE userID IS NOT NULL),
n AS (
  SELECT *, a.dateTime AS date, max(req) OVER (PARTITION BY "userID", a.dateTime) AS newest FROM d),
z AS (
  SELECT "userID", date, unnest(a."value".heartRateZones) AS z FROM n WHERE req IS NOT DISTINCT FROM newest)
SELECT "userID", date, z."name" AS zone,
       arg_max(z."min", struct_pack(m := z."minutes", c := z.caloriesOut, x := z."max", n := z."min")) AS min_bpm,
       arg_max(z."max", struct_pack(m := z."minutes", c := z.caloriesOut, x := z."max", n := z."min")) AS max_bpm,
       max(z."minutes") AS "minutes",
       arg_max(z.caloriesOut, struct_pack(m := z."minutes", c := z.caloriesOut, x := z."max", n := z."min")) AS calories_out
FROM z GROUP BY 1, 2, 3
