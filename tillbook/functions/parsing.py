"""Parse raw cells into typed values. Invalid input returns null instead of raising an error."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    isnan,
    lit,
    regexp_replace,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType

from tillbook.functions.dates import from_epoch

# Accepted number and timestamp formats. Spark's casts are more lenient, allowing "1d" or "12:40".
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?\z"
)
MONTH_FIRST_TIMESTAMP_PATTERN = r"^(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"

# Date serial numbers in Excel's 1900 date system.
SERIAL_OF_FALSE_LEAP_DAY = 60
SERIAL_OF_1904 = 1_462
SERIAL_OF_1970 = 25_569
SERIAL_OF_YEAR_10000 = 2_958_466
SECONDS_PER_DAY = 86_400


def parse_number(text: Column, dtype: DecimalType) -> Column:
    """Parse a string as a decimal, rounding half away from zero. Return null on overflow."""
    text = trim(text)
    # Check the magnitude as a double first so exponents like 1e-999999999 don't fail the decimal cast.
    magnitude = F.abs(text.try_cast("double"))
    value = when(magnitude < 10.0 ** -(dtype.scale + 1), lit(0).cast(dtype)).when(
        magnitude < 1e38, text.try_cast(dtype)
    )
    return when(text.rlike(NUMBER_PATTERN), value)


def _rounding_limits(dtype: DecimalType) -> tuple[float, float]:
    """Return the smallest double that rounds to a positive value and the smallest that overflows."""
    half_unit = Decimal(5).scaleb(-dtype.scale - 1)
    return float(half_unit), float(10 ** (dtype.precision - dtype.scale) - half_unit)


def round_number(number: Column, dtype: DecimalType) -> Column:
    """Convert a double to a decimal, rounding its printed value half away from zero (1.0005 to 1.001).

    NaN, infinity and overflow return null. Equivalent to ``try_cast``, but avoids the per-value string
    round trip that dominates scan time. Each midpoint of up to 15 digits maps to a distinct double, so
    comparing against that double gives exact rounding.
    """
    if dtype.precision >= 15:
        return number.try_cast(dtype)
    scale_factor = 10.0**dtype.scale
    magnitude = F.abs(number)
    floored = floor(magnitude * scale_factor)
    rounded = floored + (magnitude >= (floored + 0.5) / scale_factor).cast("bigint")
    signed = (rounded * when(number < 0, -1).otherwise(1)).cast(
        DecimalType(dtype.precision, 0)
    )
    return when(
        magnitude < _rounding_limits(dtype)[1],
        (signed * Decimal(1).scaleb(-dtype.scale)).cast(dtype),
    )


def rounds_to_positive(number: Column, dtype: DecimalType) -> Column:
    """Express ``round_number(number, dtype) > 0`` as a range check to allow Parquet predicate pushdown."""
    lower_bound, upper_bound = _rounding_limits(dtype)
    return (number >= lower_bound) & (number < upper_bound)


def parse_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a timezone-naive timestamp from ISO, ``M/d/yyyy H:mm`` or any extra Spark pattern in ``formats``."""
    text = trim(text)
    normalized = when(text.rlike(ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(MONTH_FIRST_TIMESTAMP_PATTERN),
        regexp_replace(text, MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2 $4"),
    )
    # Parse custom patterns as UTC to avoid daylight saving time gaps.
    utc_timestamps = [
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
        for pattern in formats
    ]
    return coalesce(
        normalized.try_cast("timestamp_ntz"),
        *[from_epoch("MICROSECOND", unix_micros(ts)) for ts in utc_timestamps],
    )


def parse_date_serial(serial: Column, from_1904: Column) -> Column:
    """Convert an Excel date serial to a timezone-naive timestamp, rounded to the nearest second.

    The 1900 date system includes the nonexistent 29 February 1900, which returns null.
    """
    epoch = (
        when(from_1904, SERIAL_OF_1970 - SERIAL_OF_1904)
        .when(serial >= SERIAL_OF_FALSE_LEAP_DAY + 1, SERIAL_OF_1970)
        .when(serial < SERIAL_OF_FALSE_LEAP_DAY, SERIAL_OF_1970 - 1)
        .cast("bigint")
    )
    seconds = floor(serial * SECONDS_PER_DAY + 0.5) - epoch * SECONDS_PER_DAY
    in_range = (serial >= 0) & (serial - epoch < SERIAL_OF_YEAR_10000 - SERIAL_OF_1970)
    return when(in_range, from_epoch("SECOND", seconds))


def normalize_id(number: Column) -> Column:
    """Convert a floating-point ID to a string, e.g. 12345678.0 to "12345678"."""
    integer_id = number.try_cast("bigint")
    return when(number == integer_id, integer_id.cast("string")).when(
        ~isnan(number), number.cast("string")
    )


def parse_customer_id(text: Column) -> Column:
    """Strip the ".0" suffix that exports add to customer IDs. Return null for guests (empty or "nan")."""
    stripped_id = regexp_replace(trim(text), r"\.0\z", "")
    return when(~stripped_id.rlike(r"^(?i:nan)?\z"), stripped_id)
