"""Time expressions: ISO text with mixed offsets, lead-time arithmetic, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: date, 'T' or one space, time with optional fraction, then 'Z',
# '+hh:mm', '-hh:mm' or nothing (nothing means UTC).
ISO_UTC_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"
)


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ISO-8601 text into a UTC ``TIMESTAMP_NTZ``; unreadable text gives NULL.

    The offset is applied by arithmetic on the wall-clock time, so the result
    does not depend on the session time zone.
    """
    s = F.col(text) if isinstance(text, str) else text

    # Text is matched once; in text that matches, every part but the fraction has a fixed place.
    def number(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    rest = F.substring(s, 20, 14)
    offset = F.ltrim(rest, F.lit(".0123456789"))
    fraction = F.left(rest, F.length(rest) - F.length(offset))
    seconds = F.concat(F.substring(s, 18, 2), fraction).try_cast("decimal(8,6)")
    local = F.try_make_timestamp_ntz(number(1, 4), number(6, 2), number(9, 2), number(12, 2), number(15, 2), seconds)
    sign = F.substring(offset, 1, 1)
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    offset_minutes = F.when(sign == "-", -minutes).when(sign == "+", minutes).otherwise(F.lit(0))
    return F.when(s.rlike(ISO_UTC_PATTERN), F.timestamp_add("MINUTE", -offset_minutes, local))


def add_minutes(ts: Column | str, minutes: Column | str | int) -> Column:
    """``ts`` plus a whole number of minutes, keeping the timestamp type."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if isinstance(minutes, int):
        minutes = F.lit(minutes)
    elif isinstance(minutes, str):
        minutes = F.col(minutes)
    return F.timestamp_add("MINUTE", minutes, ts)


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from ``earlier`` to ``later``."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MINUTE", earlier, later).cast("int")


def ceil_to_minutes(ts: Column | str, step: int) -> Column:
    """Round a timestamp up to the next multiple of ``step`` minutes since midnight.

    A timestamp already on a multiple (to the microsecond) stays.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_trunc("DAY", ts).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", day, ts)
    step_us = step * 60 * 1_000_000
    blocks = F.ceil(micros / F.lit(step_us)).cast("long")
    return F.timestamp_add("MINUTE", blocks * step, day)


def as_timestamp_ntz(value) -> Column:
    """A literal (``datetime``, ``date`` or ISO text) as a ``TIMESTAMP_NTZ`` column."""
    import datetime as _dt

    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")
    if isinstance(value, _dt.date):
        return F.lit(_dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def is_date_only(value) -> bool:
    """True when a bound is given as a calendar date without a time of day."""
    import datetime as _dt
    import re

    if isinstance(value, _dt.datetime):
        return False
    if isinstance(value, _dt.date):
        return True
    return isinstance(value, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", value.strip()) is not None
