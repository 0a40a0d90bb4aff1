-- Per user and day: samples (repeats once, largest value), min, max and mean rate, and the resting rate of that day's replies.
WITH s AS (
  SELECT coalesce(e.userID, userID) AS "userID", coalesce(e.date, activitiesHeart[1].dateTime) AS date, e."time" AS "time", e."value" AS v,
         CASE WHEN activitiesHeart[1].dateTime = coalesce(e.date, activitiesHeart[1].dateTime) THEN activitiesHeart[1]."value".restingHeartRate END AS resting
  FROM (SELECT userID, activitiesHeart, unnest(activitiesHeartIntraday.dataset) AS e FROM heart_rate_responses)),
per AS (SELECT "userID", date, "time", max(v) AS v, max(resting) AS resting FROM s WHERE "userID" IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3)
SELECT "userID", date, count(*) AS samples, min(v) AS min_bpm, max(v) AS max_bpm, avg(v) AS avg_bpm, max(resting) AS resting_bpm
FROM per GROUP BY 1, 2
