"""Calendar and time-of-day expressions used by the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` of a date or timestamp as an int, e.g. 20050101."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(key: Column | str) -> Column:
    """The calendar day of a ``yyyyMMdd`` int key."""
    key = _c(key)
    return F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100), key % 100)


def month_id(d: Column | str) -> Column:
    """``year * 100 + month`` as an int, e.g. 200501."""
    d = _c(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def full_date_name(d: Column | str) -> Column:
    """Day label of the calendar, e.g. ``Saturday, 01-01-2005``."""
    return F.date_format(_c(d), "EEEE, MM-dd-yyyy")


def month_name(d: Column | str) -> Column:
    """Month label of the calendar, e.g. ``January - 2005``."""
    return F.date_format(_c(d), "MMMM - yyyy")


def long_date(ts: Column | str) -> Column:
    """English long date of a timestamp, e.g. ``Thursday, March 6, 2025``."""
    return F.date_format(_c(ts), "EEEE, MMMM d, yyyy")


def hour_minute(ts: Column | str) -> Column:
    """24-hour ``HH:mm`` of a timestamp."""
    return F.date_format(_c(ts), "HH:mm")


def time_text_to_seconds(text: Column | str) -> Column:
    """Seconds since midnight of ``H:mm[:ss[.fff]]`` text, rounded to the whole second, halves up.

    ``11:59:59.6`` gives 43200. Text that does not parse gives null.
    """
    text = F.trim(_c(text))
    pattern = r"^(\d{1,2}):(\d{2})(?::(\d{2}(?:\.\d+)?))?$"
    ok = text.rlike(pattern)
    hours = F.regexp_extract(text, pattern, 1).try_cast("int")
    minutes = F.regexp_extract(text, pattern, 2).try_cast("int")
    secs_text = F.regexp_extract(text, pattern, 3)
    secs = F.when(secs_text == "", F.lit(0)).otherwise(
        F.round(secs_text.try_cast("decimal(12,6)"), 0).cast("int")
    )
    return F.when(ok, (hours * 3600 + minutes * 60 + secs).cast("int"))


def seconds_to_text(seconds: Column | str) -> Column:
    """Show seconds since midnight as ``HH:mm:ss``."""
    s = _c(seconds)
    return F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600).cast("int"), F.floor((s % 3600) / 60).cast("int"), (s % 60).cast("int")
    )


def hours_worked(start_s: Column | str, end_s: Column | str) -> Column:
    """Hour boundaries crossed between two times of day, with no wrap at midnight.

    08:59 to 09:01 counts 1; 21:00 to 05:00 counts -16.
    """
    return (F.floor(_c(end_s) / 3600) - F.floor(_c(start_s) / 3600)).cast("int")


def wrapped_hours(hours: Column | str) -> Column:
    """Hours worked read past midnight: a negative count gains 24 (21:00 to 05:00 gives 8)."""
    h = _c(hours)
    return F.when(h < 0, h + 24).otherwise(h)


def span_end(start_s: Column | str, end_s: Column | str) -> Column:
    """End second of a booking span that runs past midnight when it ends at or before its start."""
    start_s, end_s = _c(start_s), _c(end_s)
    return F.when(end_s <= start_s, end_s + SECONDS_PER_DAY).otherwise(end_s)


def at_time_of_day(d: Column | str, seconds: Column | str) -> Column:
    """Timestamp (no time zone) of a date plus seconds since midnight."""
    d, seconds = _c(d), _c(seconds)
    return F.timestamp_add("SECOND", seconds, d.cast("timestamp_ntz"))
