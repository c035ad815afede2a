"""Column expressions for exact monetary sums, ratios and currency formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    lit,
    try_divide,
    zeroifnull,
)

from tillbook.schemas import MONEY_TYPE


def line_total(quantity: Column, price: Column) -> Column:
    """Return the unrounded total of an invoice line."""
    return quantity * price


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TYPE)


def daily_mean(total: Column, num_days: Column) -> Column:
    """Return the daily average at a scale sufficient for exact rounding to dollars, or null for zero days."""
    return try_divide(total.cast(MONEY_TYPE), num_days.cast("decimal(7,0)"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division can keep as few as six decimal places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def format_dollars(amount: Column) -> Column:
    """Format an amount as "$1,234", rounding half to even."""
    return concat(lit("$"), format_number(bround(amount, 0), 0))
