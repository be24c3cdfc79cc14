"""UTC timestamp helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersieve.functions.numbers import floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for `window` and `withWatermark`."""
    return f"{micros(duration)} microseconds"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO datetime, assuming UTC if it has no offset. Return null for other input.

    A plain cast is too permissive: it reads "2025" as a year and "12:30:00" as that time today.
    """
    # Fast path: nearly all timestamps use one format, which is cheaper to detect without a regex.
    is_standard_format = (
        (F.octet_length(text) == 19)
        & (text.substr(5, 1) == "-")
        & (text.substr(17, 1) == ":")
    )
    is_naive = is_standard_format | text.rlike(rf"^{_DATETIME_PATTERN}\z")
    has_zone = text.rlike(rf"^{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z")
    text_with_zone = F.when(is_naive, F.concat(text, F.lit("Z"))).when(has_zone, text)
    return text_with_zone.try_cast("timestamp")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift `timestamp` by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, from the epoch."""
    return floor_div(F.unix_micros(timestamp), micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(index.cast("long") * micros(duration))


def floor_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period."""
    return period_start(period_index(timestamp, duration), duration)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of `timestamp`, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24)).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """`instant` as `yyyy-MM-dd HH:mm:ss` in UTC, with a fraction only if it has one."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )
