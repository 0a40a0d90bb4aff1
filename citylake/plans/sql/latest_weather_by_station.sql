-- One current observation per station: greatest dt, then warmest, then windiest reply.
WITH f AS (
  SELECT id AS station_id, name AS city, make_timestamp(dt * 1000000) AS "dateTime", main.temp AS temperature,
         main.feels_like AS "feelsLike", main.humidity AS humidity, wind.speed AS "windSpeed", clouds."all" AS cloudiness,
         rain."oneHour" AS "rainLast1Hour", snow."oneHour" AS "snowLast1Hour",
         coord.lon AS lon, coord.lat AS lat, main.temp_min AS tmin, main.temp_max AS tmax, main.pressure AS pressure,
         visibility, wind.deg AS deg, wind.gust AS gust, rain."threeHours" AS r3, snow."threeHours" AS s3,
         sys.sunrise AS sunrise, sys.sunset AS sunset, timezone, sys.country AS country
  FROM weather_observations)
SELECT station_id, city, "dateTime", temperature, "feelsLike", humidity, "windSpeed", cloudiness, "rainLast1Hour", "snowLast1Hour"
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY "dateTime" DESC, temperature DESC NULLS LAST, "windSpeed" DESC NULLS LAST,
        lon NULLS LAST, lat NULLS LAST, tmin NULLS LAST, tmax NULLS LAST, "feelsLike" NULLS LAST, pressure NULLS LAST, humidity NULLS LAST,
        visibility NULLS LAST, deg NULLS LAST, gust NULLS LAST, cloudiness NULLS LAST, "rainLast1Hour" NULLS LAST, r3 NULLS LAST,
        "snowLast1Hour" NULLS LAST, s3 NULLS LAST, sunrise NULLS LAST, sunset NULLS LAST, timezone NULLS LAST, country NULLS LAST,
        city NULLS LAST) AS rn FROM f)
WHERE rn = 1
