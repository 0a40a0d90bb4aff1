-- Per station and local day (the reply's own offset): temperature range and mean, observations, wet observations.
WITH d AS (SELECT DISTINCT * FROM weather_observations)
SELECT id AS station_id, CAST(make_timestamp((dt + timezone) * 1000000) AS DATE) AS local_date, min(name) AS city,
       count(*) AS observations, min(main.temp) AS min_temp, max(main.temp) AS max_temp, avg(main.temp) AS avg_temp,
       count(*) FILTER (WHERE rain IS NOT NULL OR snow IS NOT NULL) AS wet_observations
FROM d GROUP BY 1, 2
