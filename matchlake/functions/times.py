"""UTC date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, expr, lit, trunc

MILLIS_PER_DAY = 86_400_000


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or NULL if the date is out of range."""
    return date_from_unix_date(floor_div(epoch_ms, MILLIS_PER_DAY).try_cast("int"))


def utc_month(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to the first day of the UTC month."""
    return trunc(utc_day(epoch_ms), "month")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch microseconds."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(19, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def epoch_millis(timestamp: Column) -> Column:
    return floor_div(epoch_micros(timestamp), 1000)
