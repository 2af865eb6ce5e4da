"""Event-time arithmetic.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The Unix epoch falls on a Thursday.
_FIRST_MONDAY = 4 * DAY


def micros(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // MICROSECOND


def duration(span: timedelta) -> str:
    """Format a duration as an interval string for `window` and `withWatermark`."""
    return f"{micros(span)} microseconds"


def floor_to(value: Column, width: int) -> Column:
    """Round `value` down to a multiple of `width`, toward negative infinity."""
    return value - F.pmod(value, F.lit(width))


def micros_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to whole seconds, rounding toward negative infinity."""
    return F.call_function(
        "div", floor_to(microseconds, micros(SECOND)), F.lit(micros(SECOND))
    )


def add_duration(ts: Column | str, span: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(span))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(ts: Column | str, length: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `ts`."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), micros(length)))


def period_end(ts: Column | str, length: timedelta) -> Column:
    """Return the exclusive end of the tumbling window containing `ts`."""
    return add_duration(period_start(ts, length), length)


def week_start(ts: Column | str) -> Column:
    """Return the start (Monday 00:00 UTC) of the week containing `ts`."""
    return add_duration(
        period_start(add_duration(ts, -_FIRST_MONDAY), WEEK), _FIRST_MONDAY
    )


def calendar_date(ts: Column | str, utc_offset: timedelta = ZERO) -> Column:
    """Return the date of `ts` at a fixed UTC offset."""
    midnight = floor_to(F.unix_micros(ts) + micros(utc_offset), micros(DAY))
    return F.date_from_unix_date(
        F.call_function("div", midnight, F.lit(micros(DAY))).cast("int")
    )


def clock_text(ts: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.S` in time zone `zone`."""
    since_epoch = F.unix_micros(ts) * F.lit(MICROSECOND)
    utc_ts = F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    # Avoid `date_format`: it converts via the session time zone, which shifts times in a DST gap.
    return F.substring(F.concat(local_ts.cast("string"), F.lit(".0")), 1, 21)
