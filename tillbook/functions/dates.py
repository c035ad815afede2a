"""Date arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    lit,
    make_dt_interval,
    timestamp_add,
    trunc,
    year,
)


def truncate_to_day(timestamp: Column) -> Column:
    """Return the date part of a timestamp."""
    return timestamp.cast("date")


def truncate_to_month(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def extract_year(timestamp: Column) -> Column:
    """Return the calendar year of a timestamp or date."""
    return year(truncate_to_day(timestamp))


def shift_timestamp(
    timestamp: Column, days: Column | int = 0, minutes: Column | int = 0
) -> Column:
    """Add days and minutes to a timestamp. Negative offsets shift it earlier."""
    return timestamp + make_dt_interval(days=lit(days), mins=lit(minutes))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between two timestamps, unlike ``datediff``, which counts date boundaries."""
    return extract(lit("DAY"), end - start).cast("bigint")


def from_epoch(unit: str, offset: Column) -> Column:
    """Return the timezone-naive timestamp ``offset`` units after the Unix epoch."""
    return timestamp_add(unit, offset, lit("1970-01-01").cast("timestamp_ntz"))
