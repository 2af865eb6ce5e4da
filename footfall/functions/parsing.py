"""Strict parsers for string fields. Each returns null for malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH_SECONDS = 9_999_999_999

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# Access log timestamp format: dd/MM/yyyy:HH:mm:ss, with every component zero-padded.
_LOG_TIME_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)


def non_empty(field: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(field != "", field)


def int64(field: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint; a plain cast would accept whitespace."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def int32(field: Column) -> Column:
    """Parse a 32-bit integer."""
    return int64(field).try_cast("int")


def epoch_time(field: Column) -> Column:
    """Parse epoch seconds as a timestamp. The upper bound rejects values in milliseconds."""
    seconds = field.try_cast("bigint")
    is_valid = field.rlike(_INTEGER_PATTERN) & seconds.between(0, MAX_EPOCH_SECONDS)
    return F.timestamp_seconds(F.when(is_valid, seconds))


def log_time(field: Column, zone: str = "UTC") -> Column:
    """Parse a valid `dd/MM/yyyy:HH:mm:ss` timestamp in time zone `zone`."""

    def extract_int(position: int, length: int = 2) -> Column:
        return F.substring(field, position, length).try_cast("int")

    day = extract_int(1)
    month = extract_int(4)
    year = extract_int(7, 4)
    hour = extract_int(12)
    minute = extract_int(15)
    second = extract_int(18)
    timestamp = F.try_make_timestamp(
        year, month, day, hour, minute, second, F.lit(zone)
    )
    return F.when(field.rlike(_LOG_TIME_PATTERN), timestamp)
