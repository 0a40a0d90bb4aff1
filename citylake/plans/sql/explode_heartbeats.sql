-- One heartbeat per intraday sample, missing sample fields filled from the enclosing reply (zone UTC).
WITH s AS (
  SELECT userID AS reply_user, requestTimestamp AS reply_request, activitiesHeart[1].dateTime AS first_date,
         activitiesHeartIntraday.datasetInterval AS ds_interval, activitiesHeartIntraday.datasetType AS ds_type,
         unnest(activitiesHeartIntraday.dataset) AS e
  FROM heart_rate_responses),
f AS (
  SELECT e."time" AS "time", e."value" AS "value", coalesce(e.date, first_date) AS date,
         coalesce(e."interval", ds_interval) AS "interval", coalesce(e.granularity, ds_type) AS granularity,
         coalesce(e.userID, reply_user) AS "userID", coalesce(e.requestTimestamp, reply_request) AS req, e.eventTimestamp AS ev
  FROM s)
SELECT "time", "value", date, "interval", granularity, "userID",
       make_timestamp(req * 1000) AS "requestTimestamp",
       coalesce(make_timestamp(ev * 1000),
                CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match("time", '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(date || ' ' || "time", '%Y-%m-%d %H:%M:%S') END) AS "eventTimestamp"
FROM f
