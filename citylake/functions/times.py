"""Clock and calendar expressions: service times past midnight, local wall time, epoch text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "US/Eastern"

# H:MM:SS or HH:MM:SS; hours may run past 24 for service continuing after midnight.
_CLOCK = "^(\\d{1,2}):([0-5]\\d):([0-5]\\d)$"

# yyyy-MM-dd, optionally T or space and HH:mm:ss, an optional fraction and an optional offset.
_ISO = "^(\\d{4})-(\\d{2})-(\\d{2})(?:[T ](\\d{2}):(\\d{2}):(\\d{2})(?:\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?)?$"


def ts_literal(value: str | dt.datetime) -> Column:
    """A UTC instant literal from ``YYYY-MM-DD HH:MM:SS`` text or a naive UTC datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_utc_timestamp(F.lit(value).cast("timestamp_ntz"), "UTC")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def clock_seconds(text: Column) -> Column:
    """Seconds after the service day's start for H:MM:SS text; NULL when it does not match."""
    h = F.regexp_extract(text, _CLOCK, 1)
    m = F.regexp_extract(text, _CLOCK, 2)
    s = F.regexp_extract(text, _CLOCK, 3)
    secs = h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int")
    return F.when(text.rlike(_CLOCK), secs)


def clock_hours(text: Column) -> Column:
    return F.when(text.rlike(_CLOCK), F.regexp_extract(text, _CLOCK, 1).cast("int"))


def wall_time_to_utc(day: Column, seconds: Column, zone: str) -> Column:
    """``day`` plus ``seconds`` read as wall-clock time in ``zone``, as a UTC instant."""
    wall = F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + seconds)
    return F.to_utc_timestamp(wall, zone)


def service_day_instant(service_date: Column, seconds: Column, zone: str) -> Column:
    """Instant of a schedule time: noon of the service date in ``zone`` minus 12 h plus ``seconds``.

    This is how the schedule format counts service time, so on the days clocks
    change the result differs by an hour from local midnight plus the offset.
    """
    noon = F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(service_date).cast("bigint") * 86400 + 43200), zone)
    return F.timestamp_seconds(F.unix_seconds(noon) - 43200 + seconds)


def local_wall(ts: Column, zone: str) -> Column:
    """A UTC instant shown as wall-clock time in ``zone``."""
    return F.from_utc_timestamp(ts, zone)


def local_date(ts: Column, zone: str) -> Column:
    return F.to_date(F.from_utc_timestamp(ts, zone))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant, fractions dropped."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def iso_text_epoch_millis(text: Column) -> Column:
    """Epoch milliseconds, cut to whole seconds, of ISO-style date or date-time text.

    Text without an offset is UTC, a bare date is midnight UTC, an offset is honoured;
    any other form, an impossible date or time, empty or NULL give NULL.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO, i)

    matched = text.rlike(_ISO)
    has_time = part(4) != ""
    hh = F.when(has_time, part(4).cast("int")).otherwise(F.lit(0))
    mi = F.when(has_time, part(5).cast("int")).otherwise(F.lit(0))
    ss = F.when(has_time, part(6).cast("int")).otherwise(F.lit(0))
    wall = F.try_make_timestamp_ntz(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hh, mi, ss)
    wall_secs = F.unix_seconds(F.to_utc_timestamp(wall, "UTC"))
    off = part(7)
    off_secs = (
        F.when((off == "") | (off == "Z"), F.lit(0))
        .otherwise(
            F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
            * (F.substring(off, 2, 2).cast("int") * 3600 + F.substring(off, 5, 2).cast("int") * 60)
        )
    )
    return F.when(matched, (wall_secs - off_secs) * 1000)
