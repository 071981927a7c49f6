"""Time columns derived from the epoch-millisecond strings posts carry.

Posts store their time as a string of epoch milliseconds (``"1456790427123"``).
The archive convention reads the *first ten characters* as epoch seconds
instead of dividing by 1000; for the 13-digit values of the feed this is the
same instant, and for other lengths it yields a defined (if odd) value rather
than an error. Every function here is a pure column expression, evaluated in the
JVM, and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(raw: Column | str) -> Column:
    """First ten characters of a millisecond string as a BIGINT.

    Null when the string is null, shorter than ten characters, or those
    characters are not all ASCII digits. Never raises.
    """
    head = F.substring(_col(raw), 1, 10)
    return F.when(head.rlike(r"^[0-9]{10}\z"), head.cast("bigint"))


def utc_timestamp(raw: Column | str) -> Column:
    """The instant ``epoch_seconds(raw)`` seconds after the epoch (whole seconds)."""
    return F.timestamp_seconds(epoch_seconds(raw))


def day_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar day containing a non-negative epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_day(raw: Column | str) -> Column:
    """UTC calendar day of ``epoch_seconds(raw)``, whatever the session zone."""
    return day_of_seconds(epoch_seconds(raw))


def utc_day_us(raw: Column | str) -> Column:
    """The UTC day written month first, ``MM/dd/yyyy``, as older documents stored it."""
    return format_day_us(utc_day(raw))


def format_day_us(day: Column | str) -> Column:
    """Render a DATE as ``MM/dd/yyyy``."""
    return F.date_format(_col(day), "MM/dd/yyyy")


def millis_or_null(raw: Column | str) -> Column:
    """The whole millisecond string as a BIGINT when it is all digits, else null."""
    c = _col(raw)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def has_usable_time(raw: Column | str) -> Column:
    """True when the string's first ten characters are ASCII digits."""
    return F.coalesce(_col(raw).rlike("^[0-9]{10}"), F.lit(False))


def file_minute_millis(file_path: Column | str) -> Column:
    """Epoch milliseconds of the minute encoded in an archive key ``YYYY/MM/DD/HH/mm.json``.

    Null when the key does not follow that layout or names an impossible time.
    """
    m = F.regexp_extract(_col(file_path), r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})\.json$", 1)
    parts = F.split(m, "/")
    ts = F.try_make_timestamp(
        F.get(parts, 0).cast("int"), F.get(parts, 1).cast("int"), F.get(parts, 2).cast("int"),
        F.get(parts, 3).cast("int"), F.get(parts, 4).cast("int"), F.lit(0), F.lit("UTC"),
    )
    return F.when(m != "", F.unix_millis(ts))
