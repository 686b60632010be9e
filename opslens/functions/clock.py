"""Time-of-day slots and duration text, as native column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def utc_midnight(day: dt.date) -> Column:
    """Midnight UTC of ``day`` as a timestamp, whatever the session time zone."""
    return F.make_timestamp(
        F.lit(day.year), F.lit(day.month), F.lit(day.day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour of ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(3600 * MICROS_PER_SECOND)))


def utc_day(ts: Column) -> Column:
    """The UTC date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def round_to_slot(ts: Column, minutes: int = 10) -> Column:
    """The hour of ``ts`` plus ``minutes`` x round(minute / ``minutes``), half up; seconds are ignored.

    06:04:59 -> 06:00, 06:05 -> 06:10, 23:55 -> next midnight.
    """
    minute = F.floor(F.pmod(F.unix_micros(ts), F.lit(3600 * MICROS_PER_SECOND)) / F.lit(60 * MICROS_PER_SECOND))
    steps = F.round(minute / F.lit(float(minutes)), 0).cast("long")
    return F.timestamp_micros(F.unix_micros(utc_hour(ts)) + steps * F.lit(minutes * 60 * MICROS_PER_SECOND))


def time_of_day_text(ts: Column) -> Column:
    """``HH:mm:ss`` of a timestamp in UTC, whatever the session time zone."""
    return clock_text(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)))


def clock_seconds(text: Column) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text."""
    parts = F.split(text, ":")
    return parts[0].cast("int") * 3600 + parts[1].cast("int") * 60 + parts[2].cast("int")


def clock_text(seconds: Column) -> Column:
    """``HH:MM:SS`` of a whole number of seconds, wrapped into one day."""
    s = F.pmod(seconds.cast("long"), F.lit(SECONDS_PER_DAY))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def add_to_time_of_day(slot: Column, seconds: Column) -> Column:
    """``HH:MM:SS`` of a time of day (text) plus a duration in seconds, wrapping at midnight."""
    return clock_text(clock_seconds(slot) + F.floor(seconds))


def time_of_day_minutes(ts: Column) -> Column:
    """Minutes since UTC midnight, exact to the microsecond."""
    return F.pmod(F.unix_micros(ts), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)) / F.lit(60.0 * MICROS_PER_SECOND)


def _part(value: Column, unit: str, keep_zero: bool = False) -> Column:
    text = F.concat(value.cast("string"), F.lit(unit))
    return text if keep_zero else F.when(value != 0, text)


def duration_text(seconds: Column, style: str) -> Column:
    """Duration text in one of the report styles; parts are separated by single spaces.

    * ``compact``: total hours, minutes, seconds of whole seconds; every zero part left out (0 -> '').
    * ``hms``: as compact, but seconds always shown.
    * ``hms_rounded``: ``hms`` of the seconds rounded half up first.
    * ``dhms``: days, hours, minutes, seconds; zero days, hours and minutes left out, seconds always shown.
    """
    if style == "hms_rounded":
        whole = F.round(seconds, 0).cast("long")
        style = "hms"
    else:
        whole = F.floor(seconds).cast("long")
    if style in ("compact", "hms"):
        h = (whole / 3600).cast("long")
        m = ((whole % 3600) / 60).cast("long")
        s = whole % 60
        return F.concat_ws(" ", _part(h, "h"), _part(m, "m"), _part(s, "s", keep_zero=style == "hms"))
    if style == "dhms":
        d = (whole / SECONDS_PER_DAY).cast("long")
        h = ((whole % SECONDS_PER_DAY) / 3600).cast("long")
        m = ((whole % 3600) / 60).cast("long")
        s = whole % 60
        return F.concat_ws(" ", _part(d, "d"), _part(h, "h"), _part(m, "m"), _part(s, "s", keep_zero=True))
    raise ValueError(f"unknown duration style {style!r}")
