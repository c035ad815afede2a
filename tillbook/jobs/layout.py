"""On-disk partitioning and sort order of the core tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillbook.functions.dates import truncate_to_month
from tillbook.operators.partitions import split_oversized_partitions
from tillbook.operators.revenue import roll_up_line_totals, aggregate_line_totals
from tillbook.schemas import CLEAN_TABLE, COUNTRY_DAY_TABLE, DAILY_TABLE, SEGMENT_TABLE
from tillbook.sources.splits import small_splits
from tillbook.sources.store import Draft, Store

COUNTRY_DAY_KEYS = ("country", "sale_date")


def with_sale_month(lines: DataFrame) -> DataFrame:
    """Add the clean table's ``sale_month`` partition column, which enables partition pruning on date filters."""
    return lines.withColumn("sale_month", truncate_to_month(col("sale_date")))


def stage_clean_lines(store: Store, lines: DataFrame, append: bool = False) -> Draft:
    """Stage clean lines partitioned by month, with each file sorted by date and country for row group skipping.

    Each input split writes its own files. Lines are shuffled only if they cannot be read in splits small enough
    to sort in memory. Small appends are repartitioned by month first to avoid a tiny file per task and month.
    Large appends are not, because Spark splits a month by compressed size rather than row count.
    """
    with small_splits(lines.sparkSession):
        lines = split_oversized_partitions(
            with_sale_month(lines), gather_by=["sale_month"] if append else []
        )
        return store.draft(
            CLEAN_TABLE, lines, ["sale_month"], append, sort_by=["sale_date", "country"]
        )


def stage_country_daily_totals(
    store: Store, lines: DataFrame, add: bool = False
) -> Draft:
    """Stage revenue and clean line counts per country and day, merged with the stored totals if ``add`` is set."""
    totals = aggregate_line_totals(lines, *COUNTRY_DAY_KEYS)
    totals = (
        roll_up_line_totals(
            store.read(COUNTRY_DAY_TABLE).unionByName(totals), *COUNTRY_DAY_KEYS
        )
        if add
        else totals
    )
    return store.draft(COUNTRY_DAY_TABLE, totals)


def has_current_country_daily_totals(store: Store) -> bool:
    """Return whether the stored totals per country and day are up to date with the clean table."""
    return bool(store.built_from(CLEAN_TABLE)) and store.built_from(
        COUNTRY_DAY_TABLE
    ) == store.built_from(CLEAN_TABLE)


def country_days(store: Store) -> DataFrame:
    """Return totals per country and day, scanning the clean table only if the stored totals are missing or stale."""
    if has_current_country_daily_totals(store):
        return store.read(COUNTRY_DAY_TABLE)
    return aggregate_line_totals(store.read(CLEAN_TABLE), *COUNTRY_DAY_KEYS)


def sort_by_date(daily_totals: DataFrame) -> DataFrame:
    """Sort daily totals by date in a single partition so they are written as one file."""
    return daily_totals.repartition(1).sortWithinPartitions("sale_date")


def stage_daily_revenue(store: Store, daily_totals: DataFrame) -> Draft:
    """Stage daily revenue sorted by date."""
    return store.draft(DAILY_TABLE, sort_by_date(daily_totals))


def stage_segments(store: Store, segments: DataFrame) -> Draft:
    """Stage the segment table sorted by spend in descending order."""
    return store.draft(SEGMENT_TABLE, segments.orderBy(desc("monetary"), "customer_id"))
