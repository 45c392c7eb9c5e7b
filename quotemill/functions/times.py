"""Timestamp parsing and formatting, calendar fields and time zone conversion.

The session time zone must be UTC; see `session.configure_session`.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_ZONE = "Asia/Bangkok"
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
# Days from the earliest supported date (0001-01-01) to the Unix epoch, plus one.
DAYS_BEFORE_1970 = 719_163

# Timestamp formats for logs (compact, dashed), JSON responses (ISO) and alert messages (display).
COMPACT_FORMAT = "yyyyMMddHHmmss"
DASHED_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DISPLAY_FORMAT = "dd/MM/yyyy HH:mm"
UNPADDED_DISPLAY_FORMAT = "d/M/yyyy H:m"


def normalize_stamp(text: Column) -> Column:
    """Strip dashes, colons and spaces so that compact and dashed timestamps compare equal."""
    for separator in "-: ":
        text = F.replace(text, F.lit(separator))
    return text


def parse_stamp(text: Column) -> Column:
    """Parse exactly 14 ASCII digits as a UTC timestamp; null if invalid."""
    well_formed = text.rlike(r"\A(?!0000)[0-9]{14}\z")
    return F.when(well_formed, F.try_to_timestamp(text, F.lit(COMPACT_FORMAT)))


def parse_local_time(text: Column, zone: str = MARKET_ZONE) -> Column:
    """Parse a local time in the exact form `2024-02-28T16:05:18` to UTC; null if invalid."""
    well_formed = text.rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    local_ts = F.when(well_formed, F.try_to_timestamp(text, F.lit(ISO_FORMAT)))
    return F.to_utc_timestamp(local_ts, zone)


def format_stamp(ts: Column | str, pattern: str = COMPACT_FORMAT) -> Column:
    """Format a timestamp, using the compact log format by default."""
    return F.date_format(ts, pattern)


def calendar_parts(ts: Column | str = "ts") -> dict[str, Column]:
    """Return the six UTC calendar fields of a cleaned quote, for use with `withColumns`."""
    return {
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts),
    }


def quote_date(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a quote."""
    return F.to_date(ts).alias("quote_date")


def explode_calendar_periods(day: Column | str, periods: tuple[str, ...]) -> Column:
    """Generate one (`period`, `period_start`) row per period type. Weeks start on Monday."""
    starts = {
        period: F.to_date(day) if period == "day" else F.trunc(day, period)
        for period in periods
    }
    structs = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in starts.items()
    ]
    return F.inline(F.array(*structs))


def to_local_time(ts: Column | str = "ts", zone: str = MARKET_ZONE) -> Column:
    """Convert a UTC timestamp to market time, for extracting local hours, weekdays and dates."""
    return F.from_utc_timestamp(ts, zone)


def is_daytime(ts: Column | str = "ts", zone: str = MARKET_ZONE) -> Column:
    """Return whether the market time is between 09:00 (inclusive) and 18:00 (exclusive)."""
    return F.hour(to_local_time(ts, zone)).between(9, 17)


def format_local_time(
    ts: Column | str = "ts", zone: str = MARKET_ZONE, pattern: str = DISPLAY_FORMAT
) -> Column:
    """Format a timestamp in local time for display in alerts."""
    return F.date_format(to_local_time(ts, zone), pattern)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def hour_number(ts: Column | str) -> Column:
    """Return the hour bucket of `ts`, in hours since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / HOUR_SECONDS)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC, not system local time."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))
