"""Dashboard filters for cleaned sales lines and daily aggregates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

ALL_COUNTRIES = "All"
HISTORY_CUTOFF = date(2012, 1, 1)


def _as_date(day: date | str | None) -> date | None:
    return date.fromisoformat(day) if isinstance(day, str) else day


def with_default_bounds(
    daily: DataFrame, start: date | str | None, end: date | str | None
) -> tuple:
    """If only one bound is given, default the other to the first or last sale date so the two can be swapped."""
    if bool(start) == bool(end):
        return start, end
    min_date, max_date = daily.agg(F.min("sale_date"), F.max("sale_date")).first()
    return start or min_date, end or max_date


def date_range_filter(
    df: DataFrame, start: date | str | None = None, end: date | str | None = None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end``, inclusive. Reversed bounds are swapped.

    On a table partitioned by ``sale_month``, partitions outside the range are pruned.
    """
    start, end = _as_date(start), _as_date(end)
    if start and end:
        start, end = sorted((start, end))
    has_month_column = "sale_month" in df.columns
    if start:
        df = df.filter(col("sale_date") >= start)
        df = (
            df.filter(col("sale_month") >= start.replace(day=1))
            if has_month_column
            else df
        )
    if end:
        df = df.filter(col("sale_date") <= end)
        df = df.filter(col("sale_month") <= end) if has_month_column else df
    return df


def country_filter(df: DataFrame, country: str | None = None) -> DataFrame:
    """Filter by exact country match; ``None`` and "All" keep every row."""
    return (
        df if country in (None, ALL_COUNTRIES) else df.filter(col("country") == country)
    )


def trailing_days(daily: DataFrame, days: int) -> DataFrame:
    """Filter a daily aggregate to its latest date and the ``days`` before it, regardless of the current date."""
    with_latest_date = daily.withColumn(
        "_latest", F.max("sale_date").over(Window.partitionBy())
    )
    return with_latest_date.filter(datediff("_latest", "sale_date") <= days).drop(
        "_latest"
    )


def before_cutoff(daily: DataFrame, cutoff: date | str = HISTORY_CUTOFF) -> DataFrame:
    """Filter to dates strictly before the cutoff."""
    return daily.filter(col("sale_date") < _as_date(cutoff))
