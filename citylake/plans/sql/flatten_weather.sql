-- Nested weather replies as flat observations, one per reply.
SELECT coord.lon AS longitude, coord.lat AS latitude, main.temp AS temperature, main.temp_min AS "temperatureMin",
       main.temp_max AS "temperatureMax", main.feels_like AS "feelsLike", main.pressure AS pressure, main.humidity AS humidity,
       visibility, wind.speed AS "windSpeed", wind.deg AS "windDirectionDegrees", wind.gust AS "windGust",
       clouds."all" AS cloudiness, rain."oneHour" AS "rainLast1Hour", rain."threeHours" AS "rainLast3Hours",
       snow."oneHour" AS "snowLast1Hour", snow."threeHours" AS "snowLast3Hours",
       make_timestamp(dt * 1000000) AS "dateTime", make_timestamp(sys.sunrise * 1000000) AS "sunriseTime",
       make_timestamp(sys.sunset * 1000000) AS "sunsetTime", timezone, sys.country AS "countryCode", name AS city
FROM weather_observations
