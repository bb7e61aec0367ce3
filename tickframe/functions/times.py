"""Time conversions that do not depend on the session or host time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display formats of the market pages.
DATE = "yyyy-MM-dd"
DATETIME_MS = "yyyy-MM-dd HH:mm:ss.SSS"
DATETIME_S = "yyyy-MM-dd HH:mm:ss"
HTTP_DATE = "EEE, dd MMM yyyy HH:mm:ss 'GMT'"
BOOK_PAGE_TIME = "MM/dd/yyyy, HH:mm:ss.SSS"
SHORT_TIME = "MM/dd, HH:mm:ss"
DISPLAY_TZ = "Asia/Shanghai"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(value) -> Column:
    """An instant literal from a Column, a datetime or ISO text.

    Naive datetimes and text without an offset are taken as UTC, so the
    result never depends on the session time zone.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value).cast("timestamp")
    raise TypeError(f"not an instant: {value!r}")


# Timestamps count microseconds in 64 bits.
_MOST_MS = (2**63 - 1) // 1000


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds (long) to an instant; NULL beyond the range of timestamps."""
    ms = _col(c)
    return F.when(ms.between(-_MOST_MS, _MOST_MS), F.timestamp_millis(ms))


def to_epoch_ms(c: Column | str) -> Column:
    return F.unix_millis(_col(c))


def local_wall_clock(ts: Column | str, tz: str) -> Column:
    """The wall-clock time (timestamp_ntz) of an instant in zone ``tz``."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    # Counted from the epoch, so that the session's zone, with its repeated hours, has no part.
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_time_text(ts: Column | str, tz: str, pattern: str) -> Column:
    """An instant rendered as text in zone ``tz`` with a datetime pattern."""
    return F.date_format(local_wall_clock(ts, tz), pattern)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return local_wall_clock(ts, "UTC").cast("date")


def http_date(ts: Column | str) -> Column:
    """HTTP-style UTC text such as 'Mon, 01 Jan 2024 16:00:00 GMT'."""
    return local_time_text(ts, "UTC", HTTP_DATE)


def utc_wall_to_instant(ntz: Column) -> Column:
    """Inverse of ``local_wall_clock(ts, 'UTC')``."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def utc_month_start(ts: Column | str) -> Column:
    """Start of the UTC calendar month holding the instant."""
    return utc_wall_to_instant(F.date_trunc("month", local_wall_clock(ts, "UTC")))
