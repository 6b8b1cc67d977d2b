"""Calendar and clock checks, and time-zone-free UTC date/time splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A message date is yyyy-MM-dd from year 0001; a message time is HH:mm:ss on a 24-hour clock.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_calendar_date(text: Column) -> Column:
    """The DATE written as ``yyyy-MM-dd`` in ``text``, or null when it is not a real calendar date."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_calendar_date(text: Column) -> Column:
    return parse_calendar_date(text).isNotNull()


def is_clock_time(text: Column) -> Column:
    return text.rlike(TIME_PATTERN)


def event_seconds(date: Column, time: Column) -> Column:
    """Seconds from 1970 to a DATE and an ``HH:mm:ss`` time of that day, null when either is missing."""
    of_day = sum(F.substring(time, at, 2).cast("long") * unit for at, unit in ((1, 3600), (4, 60), (7, 1)))
    return F.unix_date(date).cast("long") * SECONDS_PER_DAY + of_day


def _epoch_seconds(ts: Column) -> Column:
    # Whole seconds since the epoch, rounded down, so a fraction is dropped
    # rather than rounded and instants before 1970 still floor correctly.
    micros = F.unix_micros(ts)
    return (micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))).cast("long") / F.lit(MICROS_PER_SECOND)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    seconds = _epoch_seconds(ts).cast("long")
    days = (seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_time(ts: Column) -> Column:
    """UTC time of day of an instant as ``HH:mm:ss``, the fraction of a second dropped."""
    seconds = _epoch_seconds(ts).cast("long")
    of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    text = F.format_string(
        "%02d:%02d:%02d",
        (of_day / 3600).cast("int"),
        F.pmod((of_day / 60).cast("int"), F.lit(60)),
        F.pmod(of_day, F.lit(60)).cast("int"),
    )
    return F.when(ts.isNotNull(), text)
