"""Sensor feeds: flatten weather replies, explode heart-rate replies, and daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.operators.nearby import latest_before, nearest_station
from citylake.operators.ranking import first_per_group

FLAT_WEATHER_COLUMNS = [
    "longitude", "latitude", "temperature", "temperatureMin", "temperatureMax", "feelsLike", "pressure", "humidity",
    "visibility", "windSpeed", "windDirectionDegrees", "windGust", "cloudiness", "rainLast1Hour", "rainLast3Hours",
    "snowLast1Hour", "snowLast3Hours", "dateTime", "sunriseTime", "sunsetTime", "timezone", "countryCode", "city",
]

HEARTBEAT_COLUMNS = ["time", "value", "date", "interval", "granularity", "userID", "requestTimestamp", "eventTimestamp"]

_DAY = "^(\\d{4})-(\\d{2})-(\\d{2})$"
_CLOCK24 = "^(\\d{1,2}):(\\d{2}):(\\d{2})$"


def _flat_weather_exprs() -> list[Column]:
    return [
        F.col("coord.lon").alias("longitude"), F.col("coord.lat").alias("latitude"),
        F.col("main.temp").alias("temperature"), F.col("main.temp_min").alias("temperatureMin"),
        F.col("main.temp_max").alias("temperatureMax"), F.col("main.feels_like").alias("feelsLike"),
        F.col("main.pressure").alias("pressure"), F.col("main.humidity").alias("humidity"),
        F.col("visibility"), F.col("wind.speed").alias("windSpeed"), F.col("wind.deg").alias("windDirectionDegrees"),
        F.col("wind.gust").alias("windGust"), F.col("clouds.all").alias("cloudiness"),
        F.col("rain.oneHour").alias("rainLast1Hour"), F.col("rain.threeHours").alias("rainLast3Hours"),
        F.col("snow.oneHour").alias("snowLast1Hour"), F.col("snow.threeHours").alias("snowLast3Hours"),
        F.timestamp_seconds(F.col("dt")).alias("dateTime"), F.timestamp_seconds(F.col("sys.sunrise")).alias("sunriseTime"),
        F.timestamp_seconds(F.col("sys.sunset")).alias("sunsetTime"), F.col("timezone"),
        F.col("sys.country").alias("countryCode"), F.col("name").alias("city"),
    ]


def flatten_weather(replies: DataFrame) -> DataFrame:
    """Nested current-weather replies -> the flat observation record, one row per reply."""
    return replies.select(*_flat_weather_exprs())


def latest_weather_by_station(replies: DataFrame) -> DataFrame:
    """Current observation per station: greatest dt, then warmest, then windiest reply."""
    keyed = replies.select(F.col("id").alias("station_id"), F.col("dt").alias("_dt"), *_flat_weather_exprs())
    latest = first_per_group(
        keyed, ["station_id"],
        [F.col("_dt").desc(), F.col("temperature").desc_nulls_last(), F.col("windSpeed").desc_nulls_last(),
         *[F.col(c).asc_nulls_last() for c in FLAT_WEATHER_COLUMNS if c not in ("temperature", "windSpeed")]],
    )
    return latest.select(
        "station_id", "city", "dateTime", "temperature", "feelsLike", "humidity", "windSpeed", "cloudiness",
        "rainLast1Hour", "snowLast1Hour",
    )


def weather_daily_summary(replies: DataFrame) -> DataFrame:
    """Per station and local day: temperature range and mean, observations and wet observations.

    Exact repeated replies count once; the local day uses the reply's own offset.
    """
    distinct = replies.distinct()
    return (
        distinct.select(
            F.col("id").alias("station_id"),
            F.to_date(F.timestamp_seconds(F.col("dt") + F.col("timezone"))).alias("local_date"),
            F.col("name"), F.col("main.temp").alias("temp"),
            (F.col("rain").isNotNull() | F.col("snow").isNotNull()).alias("wet"),
        )
        .groupBy("station_id", "local_date")
        .agg(
            F.min("name").alias("city"),
            F.count(F.lit(1)).alias("observations"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            F.avg("temp").alias("avg_temp"),
            F.count(F.when(F.col("wet"), F.lit(1))).alias("wet_observations"),
        )
    )


def _wall_instant(day: Column, clock: Column, zone: str) -> Column:
    """``day`` (yyyy-MM-dd) and ``clock`` (H:MM:SS) as wall time in ``zone``; NULL when either does not parse."""
    ntz = F.try_make_timestamp_ntz(
        F.regexp_extract(day, _DAY, 1).try_cast("int"), F.regexp_extract(day, _DAY, 2).try_cast("int"),
        F.regexp_extract(day, _DAY, 3).try_cast("int"), F.regexp_extract(clock, _CLOCK24, 1).try_cast("int"),
        F.regexp_extract(clock, _CLOCK24, 2).try_cast("int"), F.regexp_extract(clock, _CLOCK24, 3).try_cast("int"),
    )
    return F.when(day.rlike(_DAY) & clock.rlike(_CLOCK24), F.to_utc_timestamp(ntz, zone))


def _samples(replies: DataFrame) -> DataFrame:
    """One row per intraday sample with the reply-level fields it may inherit."""
    first_day = F.try_element_at(F.col("activitiesHeart"), F.lit(1))
    return replies.select(
        F.col("userID").alias("_reply_user"),
        F.col("requestTimestamp").alias("_reply_request"),
        first_day.getField("dateTime").alias("_first_date"),
        first_day.getField("value").getField("restingHeartRate").alias("_resting"),
        F.col("activitiesHeartIntraday.datasetInterval").alias("_interval"),
        F.col("activitiesHeartIntraday.datasetType").alias("_type"),
        F.explode(F.col("activitiesHeartIntraday.dataset")).alias("s"),
    )


def explode_heartbeats(replies: DataFrame, zone: str = "UTC", keep_reply: bool = False) -> DataFrame:
    """One heartbeat per intraday sample; missing sample fields come from the enclosing reply."""
    date = F.coalesce(F.col("s.date"), F.col("_first_date"))
    event = F.coalesce(F.timestamp_millis(F.col("s.eventTimestamp")), _wall_instant(date, F.col("s.time"), zone))
    cols = [
        F.col("s.time").alias("time"), F.col("s.value").alias("value"), date.alias("date"),
        F.coalesce(F.col("s.interval"), F.col("_interval")).alias("interval"),
        F.coalesce(F.col("s.granularity"), F.col("_type")).alias("granularity"),
        F.coalesce(F.col("s.userID"), F.col("_reply_user")).alias("userID"),
        F.timestamp_millis(F.coalesce(F.col("s.requestTimestamp"), F.col("_reply_request"))).alias("requestTimestamp"),
        event.alias("eventTimestamp"),
    ]
    extra = [F.col("_first_date"), F.col("_resting")] if keep_reply else []
    return _samples(replies).select(*cols, *extra)


def heart_rate_daily_summary(replies: DataFrame) -> DataFrame:
    """Per user and day with samples: their number, min, max and mean rate, and the resting rate of that day's replies.

    The resting rate also counts replies that carry no samples, for the user they name.

    Samples repeated in (user, date, time) count once with their largest value.
    """
    beats = explode_heartbeats(replies, "UTC", keep_reply=True).where(F.col("userID").isNotNull() & F.col("date").isNotNull())
    resting = F.when(F.col("_first_date") == F.col("date"), F.col("_resting"))
    per_sample = beats.groupBy("userID", "date", "time").agg(F.max("value").alias("value"), F.max(resting).alias("resting"))
    daily = per_sample.groupBy("userID", "date").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_bpm"),
        F.max("value").alias("max_bpm"),
        F.avg("value").alias("avg_bpm"),
        F.max("resting").alias("_of_samples"),
    )
    first = F.get("activitiesHeart", F.lit(0))
    replied = replies.select("userID", first["dateTime"].alias("date"), first["value"]["restingHeartRate"].alias("rate"))
    rates = replied.groupBy("userID", "date").agg(F.max("rate").alias("_of_replies"))
    return daily.join(rates, ["userID", "date"], "left").select(
        "userID", "date", "samples", "min_bpm", "max_bpm", "avg_bpm", F.greatest("_of_samples", "_of_replies").alias("resting_bpm"),
    )


def heart_rate_zone_minutes(replies: DataFrame) -> DataFrame:
    """Minutes and calories per heart-rate zone per user and day, from the newest reply for that day."""
    days = replies.where(F.col("userID").isNotNull()).select(
        "userID", "requestTimestamp", F.explode("activitiesHeart").alias("d")
    ).select("userID", "requestTimestamp", F.col("d.dateTime").alias("date"), F.col("d.value.heartRateZones").alias("zones"))
    w = Window.partitionBy("userID", "date")
    newest = days.withColumn("_newest", F.max("requestTimestamp").over(w)).where(
        F.col("requestTimestamp").eqNullSafe(F.col("_newest"))
    )
    zones = newest.select("userID", "date", F.explode("zones").alias("z"))
    best = zones.groupBy("userID", "date", F.col("z.name").alias("zone")).agg(
        F.max(F.struct(F.col("z.minutes").alias("minutes"), F.col("z.caloriesOut").alias("calories_out"),
                       F.col("z.max").alias("max_bpm"), F.col("z.min").alias("min_bpm"))).alias("b")
    )
    return best.select("userID", "date", "zone", "b.min_bpm", "b.max_bpm", "b.minutes", "b.calories_out")


CONDITIONS = ["dry", "rain", "snow"]
WEATHER_AGE_SECONDS = 3 * 3600


def punctuality_by_weather(history: DataFrame, stop_map: DataFrame, replies: DataFrame) -> DataFrame:
    """Per route, how punctual it is in snow, in rain and in dry weather at the station nearest to each stop.

    ``history`` has predictions with their delay. The weather is the station's latest
    observation up to three hours before the predicted arrival; without one, or for stops
    without usable coordinates, it is unknown.
    """
    number = "^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$"
    lon, lat = (F.when(F.col(c).rlike(number), F.col(c).try_cast("double")) for c in ("longitude", "latitude"))
    places = stop_map.select(F.col("tag").alias("stop_tag"), lon.alias("lon"), lat.alias("lat"))
    places = places.where("lon between -180 and 180 and lat between -90 and 90")
    seen = replies.select(F.col("id").alias("station_id"), "dt", F.col("coord.lon").alias("lon"), F.col("coord.lat").alias("lat"),
                          F.when(F.col("snow").isNotNull(), 2).when(F.col("rain").isNotNull(), 1).otherwise(0).alias("conditions"))
    stations = first_per_group(seen, ["station_id"], [F.col("dt").desc(), F.col("lon"), F.col("lat")])
    by_stop = places.join(nearest_station(places, stations), ["lon", "lat"]).select("stop_tag", "station_id")
    delays = history.where("delay_minutes is not null").select(
        "route_id", "stop_tag", "delay_minutes", "delay_category", F.unix_seconds("predicted_at").alias("_at"))
    known = latest_before(delays.join(by_stop, "stop_tag", "left"), seen, "station_id", "_at", "conditions", WEATHER_AGE_SECONDS)
    name = F.coalesce(F.get(F.array(*map(F.lit, CONDITIONS)), F.col("conditions")), F.lit("unknown"))
    return known.groupBy("route_id", name.alias("conditions")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("delay_minutes").alias("avg_delay_minutes"),
        F.avg((F.col("delay_category") == "delayed").cast("double")).alias("delayed_share"),
    )
