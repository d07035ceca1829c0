"""Date and time expressions.

All invoice times are wall-clock times taken as UTC. The expressions here build
instants with an explicit UTC zone and derive dates from epoch arithmetic, so their
results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Month-first invoice time: M/d/yyyy H:mm, month, day and hour of one or two digits
# (leading zeros allowed), a four-digit year and two-digit minutes. The whole text
# must match.
INVOICE_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"

# ISO date, optionally followed by a space or T and HH:mm or HH:mm:ss[.fraction].
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$"

_SECONDS_PER_DAY = 86400
_MICROS_PER_DAY = 86400 * 1_000_000


def _int(text: Column) -> Column:
    return text.try_cast("int")


def _wall_clock_utc(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """The UTC instant of a wall-clock time given as integer parts; NULL when the parts are impossible.

    Built from date and epoch arithmetic (no per-row exceptions): the day is counted
    from the first of the month and must stay in that month.
    """
    first = F.make_date(F.greatest(year, F.lit(1)), F.least(F.greatest(month, F.lit(1)), F.lit(12)), F.lit(1))
    date = F.date_add(first, F.least(F.greatest(day, F.lit(1)), F.lit(31)) - 1)
    valid = (
        (year >= 1)
        & month.between(1, 12)
        & (day >= 1)
        & (F.month(date) == month)
        & hour.between(0, 23)
        & minute.between(0, 59)
    )
    seconds = F.unix_date(date).cast("long") * F.lit(_SECONDS_PER_DAY) + hour * 3600 + minute * 60
    return F.when(valid, F.timestamp_seconds(seconds))


# Session time zones whose wall clock is UTC.
_UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Etc/UCT", "Universal", "Zulu"}


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_ZONES


def parse_invoice_time(text: Column) -> Column:
    """Parse month-first ``M/d/yyyy H:mm`` text as a UTC instant; anything else is NULL.

    Trailing seconds, two-digit years, ISO text, surrounding white space and
    impossible dates or times (29 February of a common year, hour 25, month 13)
    all give NULL; parsing never raises. An anchored pattern check guards the
    parse. In a UTC session Spark's own pattern parser does the work; in any other
    session zone the time is built from its parts with date arithmetic, so a wall
    clock that a local daylight-saving change skips is still read as UTC.
    """
    if _session_is_utc():
        return F.when(text.rlike(INVOICE_TIME_PATTERN), F.try_to_timestamp(text, F.lit("M/d/yyyy H:mm")))
    date_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    month = _int(F.substring_index(date_part, "/", 1))
    day = _int(F.substring_index(F.substring_index(date_part, "/", 2), "/", -1))
    year = _int(F.substring_index(date_part, "/", -1))
    hour = _int(F.substring_index(time_part, ":", 1))
    minute = _int(F.substring_index(time_part, ":", -1))
    return F.when(text.rlike(INVOICE_TIME_PATTERN), _wall_clock_utc(year, month, day, hour, minute))


def parse_iso_time(text: Column) -> Column:
    """Parse ISO date-time text (no pattern given) as a UTC instant; other text is NULL.

    Surrounding white space is ignored. A bare date is its midnight.
    """
    trimmed = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    date_part = F.substring(trimmed, 1, 10)
    rest = F.substring(trimmed, 12, 64)
    year = _int(F.substring(date_part, 1, 4))
    month = _int(F.substring(date_part, 6, 2))
    day = _int(F.substring(date_part, 9, 2))
    hours = F.coalesce(_int(F.substring(rest, 1, 2)), F.lit(0))
    minutes = F.coalesce(_int(F.substring(rest, 4, 2)), F.lit(0))
    whole = _wall_clock_utc(year, month, day, hours, minutes)
    # Digits after the microseconds are cut, so that 59.9999999 stays below 60.
    seconds = F.coalesce(F.substring(rest, 7, 9).try_cast("decimal(18,6)"), F.lit(0).cast("decimal(18,6)"))
    micros = (seconds * 1_000_000).cast("long")
    made = F.when(seconds < 60, F.timestamp_micros(F.unix_micros(whole) + micros))
    return F.when(trimmed.rlike(ISO_TIME_PATTERN), made)


def utc_date(ts: Column) -> Column:
    """The calendar date (UTC) of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """Month of the year (1-12, UTC) of an instant; NULL with it."""
    return F.month(utc_date(ts))


def utc_year(ts: Column) -> Column:
    """Calendar year (UTC) of an instant; NULL with it."""
    return F.year(utc_date(ts))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a DATE column."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(_SECONDS_PER_DAY))


def is_utc_midnight(ts: Column) -> Column:
    """True when the instant is exactly 00:00:00 UTC."""
    return F.pmod(F.unix_micros(ts), F.lit(_MICROS_PER_DAY)) == 0


def midnight_literal(day: dt.date) -> Column:
    """A timestamp literal for 00:00 UTC of a Python date (pushes down to Parquet)."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Round an instant down to the latest multiple of ``minutes`` since midnight UTC."""
    step = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(step)).cast("long") * F.lit(step))


def day_label(ts: Column) -> Column:
    """The ``yy-MM-dd`` label of the UTC date of an instant, e.g. 24-01-03."""
    return F.date_format(utc_date(ts), "yy-MM-dd")
