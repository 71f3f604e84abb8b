"""Date and time column expressions.

All expressions here are independent of the session time zone: instants are
built from explicit offsets and UTC days from epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a date string: a bare ISO day, or an ISO day followed by
# a space or "T", a wall-clock time, and an optional "Z" or ±HH:MM offset.
QUOTE_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?)?\z"

_MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(s: Column | str) -> Column:
    """UTC instant of a date string, or null when the string is not accepted.

    A bare day means midnight UTC and a time without an offset is UTC.
    Impossible calendar values (February 30, hour 25) give null.
    """
    s = _as_col(s)
    whole = (F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00Z")))
             .when(F.length(s) == 19, F.concat(s, F.lit("Z"))).otherwise(s))
    return F.when(s.rlike(QUOTE_DATE_PATTERN), whole.try_cast("timestamp"))


def parse_trade_date(s: Column | str) -> Column:
    """Calendar day written in an accepted date string (its first ten
    characters), not the UTC day; null whenever :func:`parse_instant` is null."""
    s = _as_col(s)
    return F.when(parse_instant(s).isNotNull(), F.substring(s, 1, 10).try_cast("date"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    micros = F.unix_micros(_as_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Instant of 00:00 UTC on a calendar day."""
    return F.timestamp_micros(F.unix_date(_as_col(d)).cast("long") * F.lit(_MICROS_PER_DAY))


def add_business_days(d: Column | str, h: Column | int) -> Column:
    """The h-th Monday-to-Friday day strictly after d (h >= 1, no holidays).

    With k = weekday(d) (Monday 0) and m = min(k, 4), weekend days are first
    moved back to Friday; the result is d + (m - k) + h + 2·floor((m + h) / 5),
    which adds a weekend for every Friday crossed.  A Friday, Saturday or
    Sunday plus one step lands on the next Monday.
    """
    d = _as_col(d)
    h = F.lit(h) if isinstance(h, int) else h
    k = F.weekday(d)
    m = F.least(k, F.lit(4))
    weekends = F.floor((m + h) / F.lit(5)).cast("int")
    return F.date_add(d, (m - k) + h + F.lit(2) * weekends)


def http_date(d: Column | str) -> Column:
    """'Mon, 04 Aug 2025 00:00:00 GMT' for a calendar day."""
    return F.concat(F.date_format(_as_col(d), "EEE, dd MMM yyyy"), F.lit(" 00:00:00 GMT"))
