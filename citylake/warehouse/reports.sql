-- Reports over the warehouse tables. Those that depend on the clock are table functions of an instant,
-- which a session calls after USE; the views show them at the default instant.
-- {zone} and {as_of} are filled in when the warehouse is loaded.

CREATE OR REPLACE VIEW reporting_tweets AS
WITH flagged AS (
  SELECT *, concat('https://www.twitter.com/', user_screen_name, '/status/', id) AS tweet_url,
         coalesce(user_screen_name IN ({official}), false) AS from_ttc,
         retweet_of_id IS NOT NULL AS is_retweet, in_reply_to_id IS NOT NULL AS is_reply
  FROM raw_tweets
)
SELECT user_screen_name, concat('@', user_screen_name) AS user_twitter_handle, coalesce(full_text, text) AS content, tweet_url,
       from_ttc, coalesce(user_screen_name = '{notices}', false) AS is_notice, is_retweet, is_reply,
       CASE WHEN is_reply THEN 'reply' WHEN is_retweet THEN 'retweet' ELSE 'first' END AS tweet_type,
       user_name, retweet_of_id, in_reply_to_id, in_reply_to_screen_name, in_reply_to_user_id AS quote_count, reply_count, retweet_count,
       favorite_count, user_url, user_location, user_followers_count, user_favourites_count, user_verified, user_statuses_count,
       user_created_at, hashtags, user_protected, possibly_sensitive, id, timestamp_ms
FROM flagged;

CREATE OR REPLACE VIEW reporting_twitter_handles AS
WITH newest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms DESC NULLS LAST, id DESC NULLS LAST) AS place
  FROM raw_tweets
  WHERE possibly_sensitive IS NULL OR (NOT possibly_sensitive AND user_screen_name NOT IN ({official}))
)
SELECT user_screen_name, concat('@', user_screen_name) AS user_twitter_handle, user_name, user_url, user_location, user_followers_count,
       user_favourites_count, if(contains(lower(user_location), 'toronto'), 'Toronto, Ontario', user_location) AS user_location_clean,
       user_verified, user_statuses_count, user_created_at, hashtags, user_protected, possibly_sensitive,
       coalesce(full_text, text) AS last_tweet, id, from_utc_timestamp(timestamp_ms, '{zone}') AS timestamp_ms
FROM newest WHERE place = 1;

CREATE OR REPLACE VIEW latest_trips AS SELECT * FROM raw_trips WHERE extract_time = (SELECT max(extract_time) FROM raw_trips);
CREATE OR REPLACE VIEW latest_stops AS SELECT * FROM raw_stops WHERE extract_time = (SELECT max(extract_time) FROM raw_stops);
CREATE OR REPLACE VIEW latest_routes AS SELECT * FROM raw_routes WHERE extract_time = (SELECT max(extract_time) FROM raw_routes);
CREATE OR REPLACE VIEW latest_stop_times AS SELECT * FROM raw_stop_times WHERE extract_time = (SELECT max(extract_time) FROM raw_stop_times);

CREATE OR REPLACE FUNCTION next_scheduled_arrivals(as_of TIMESTAMP DEFAULT {as_of})
RETURNS TABLE (route_short_name STRING, route_long_name STRING, direction_id STRING, trip_headsign STRING, stop_code STRING, stop_name STRING,
               stop_sequence INT, scheduled_at_utc_time TIMESTAMP, longitude DECIMAL(9, 6), latitude DECIMAL(8, 6), route_type STRING, rownumber INT)
RETURN
WITH today AS (SELECT to_date(from_utc_timestamp(next_scheduled_arrivals.as_of, '{zone}')) AS day),
calls AS (
  SELECT c.trip_id, c.stop_id, c.stop_sequence, t.day,
         to_utc_timestamp(timestamp_seconds(unix_date(t.day) * 86400L + split_part(c.departure_time, ':', 1) * 3600
                          + split_part(c.departure_time, ':', 2) * 60 + split_part(c.departure_time, ':', 3)), '{zone}') AS scheduled_at_utc_time
  FROM latest_stop_times c CROSS JOIN today t
  WHERE c.departure_time RLIKE '^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'
),
ranked AS (
  SELECT r.route_short_name, r.route_long_name, t.direction_id, t.trip_headsign, s.stop_code, s.stop_name, c.stop_sequence, c.scheduled_at_utc_time,
         s.stop_lon AS longitude, s.stop_lat AS latitude,
         CASE r.route_type WHEN '0' THEN 'streetcar' WHEN '1' THEN 'subway' WHEN '3' THEN 'bus' END AS route_type,
         row_number() OVER (PARTITION BY r.route_short_name, t.direction_id, s.stop_code
                            ORDER BY c.scheduled_at_utc_time, t.trip_id, c.stop_sequence NULLS LAST, c.stop_id, t.trip_headsign NULLS LAST,
                                     s.stop_name NULLS LAST, r.route_long_name NULLS LAST) AS rownumber
  FROM calls c JOIN latest_trips t ON t.trip_id = c.trip_id JOIN latest_stops s ON s.stop_id = c.stop_id JOIN latest_routes r ON r.route_id = t.route_id
  WHERE c.scheduled_at_utc_time >= next_scheduled_arrivals.as_of
    AND t.service_id = CASE dayofweek(c.day) WHEN 7 THEN '2' WHEN 1 THEN '3' ELSE '1' END
)
SELECT * FROM ranked WHERE rownumber = 1;

CREATE OR REPLACE FUNCTION next_predicted_arrivals(as_of TIMESTAMP DEFAULT {as_of})
RETURNS TABLE (stop_id STRING, route_short_name STRING, route_long_name STRING, stop_tag STRING, stop_name STRING, trip_tag STRING, vehicle_number STRING,
               arriving_on_epoch_time TIMESTAMP, published_epoch_time TIMESTAMP, arriving_in_minutes INT, arriving_in_seconds INT, rownumber INT,
               tag STRING, id STRING, longitude STRING, latitude STRING, name STRING)
RETURN
WITH soonest AS (
  SELECT *, row_number() OVER (PARTITION BY route_id, stop_tag ORDER BY arriving_on_epoch_time, published_epoch_time DESC, message_id) AS rownumber
  FROM raw_next_vehicle_arrival
  WHERE arriving_on_epoch_time >= next_predicted_arrivals.as_of AND route_id = branch
)
SELECT m.id AS stop_id, p.route_id, p.route_title, p.stop_tag, p.stop_title, p.trip_tag, p.vehicle, p.arriving_on_epoch_time, p.published_epoch_time,
       p.arriving_in_minutes, p.arriving_in_seconds, p.rownumber, m.tag, m.id, m.longitude, m.latitude, m.name
FROM soonest p JOIN raw_next_vehicle_arrival_stops m ON m.tag = p.stop_tag
WHERE p.rownumber = 1 AND m.id IS NOT NULL;

CREATE OR REPLACE FUNCTION current_arrival_delay(as_of TIMESTAMP DEFAULT {as_of})
RETURNS TABLE (route_short_name STRING, stop_tag STRING, stop_code STRING, direction_id STRING, stop_name STRING, trip_headsign STRING,
               scheduled_at_local_time TIMESTAMP, predicted_at_local_time TIMESTAMP, stop_sequence INT, delay_minutes BIGINT, arriving_in_minutes BIGINT,
               latitude DECIMAL(8, 6), longitude DECIMAL(9, 6), published_local_time TIMESTAMP, delay_category STRING)
RETURN
WITH board AS (
  SELECT p.route_short_name, p.stop_tag, s.stop_code, s.direction_id, p.stop_name, s.trip_headsign,
         from_utc_timestamp(s.scheduled_at_utc_time, '{zone}') AS scheduled_at_local_time,
         from_utc_timestamp(p.arriving_on_epoch_time, '{zone}') AS predicted_at_local_time, s.stop_sequence,
         CAST(round((unix_seconds(s.scheduled_at_utc_time) - unix_seconds(p.arriving_on_epoch_time)) / 60D) AS BIGINT) AS delay_minutes,
         CAST(round((unix_seconds(p.arriving_on_epoch_time) - unix_seconds(current_arrival_delay.as_of)) / 60D) AS BIGINT) AS arriving_in_minutes,
         s.latitude, s.longitude, from_utc_timestamp(p.published_epoch_time, '{zone}') AS published_local_time
  FROM next_predicted_arrivals(current_arrival_delay.as_of) p
  JOIN next_scheduled_arrivals(current_arrival_delay.as_of) s ON s.route_short_name = p.route_short_name AND s.stop_code = p.stop_id
)
SELECT *, CASE WHEN delay_minutes < -5 THEN 'early' WHEN delay_minutes >= 5 THEN 'delayed' ELSE 'on-time' END FROM board;

CREATE OR REPLACE VIEW reporting_next_scheduled_arrivals AS SELECT * FROM next_scheduled_arrivals();
CREATE OR REPLACE VIEW reporting_next_predicted_arrivals AS SELECT * FROM next_predicted_arrivals();
CREATE OR REPLACE VIEW reporting_current_arrival_delay AS SELECT * FROM current_arrival_delay();

CREATE OR REPLACE VIEW reporting_route_stop_profile AS
SELECT DISTINCT r.route_short_name, r.route_long_name, s.stop_code, s.stop_name,
       CASE s.wheelchair_boarding WHEN 1 THEN true WHEN 2 THEN false END AS stop_wheelchair_boarding, s.stop_lon AS longitude, s.stop_lat AS latitude
FROM (SELECT DISTINCT t.route_id, c.stop_id FROM latest_stop_times c JOIN latest_trips t ON t.trip_id = c.trip_id) served
JOIN latest_stops s ON s.stop_id = served.stop_id JOIN latest_routes r ON r.route_id = served.route_id;

CREATE OR REPLACE VIEW reporting_route_trip_profile AS
SELECT DISTINCT r.route_short_name, r.route_long_name, t.trip_id, t.trip_headsign,
       CASE t.wheelchair_accessible WHEN 1 THEN true WHEN 2 THEN false END AS trip_wheelchair_accessible,
       CASE t.bikes_allowed WHEN 1 THEN true WHEN 2 THEN false END AS trip_bikes_allowed
FROM latest_trips t JOIN latest_routes r ON r.route_id = t.route_id
WHERE t.trip_id IN (SELECT c.trip_id FROM latest_stop_times c LEFT SEMI JOIN latest_stops s ON s.stop_id = c.stop_id);
