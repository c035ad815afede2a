"""Batch evaluation of a table of dashboard requests.

Sales lines are scanned once and pre-aggregated to revenue per country and day. Each distinct filter
combination is evaluated against that small table, and the results are joined back to the requests.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    least,
    lit,
    nullif,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from tillbook.functions.money import daily_mean, money_sum
from tillbook.operators.cleaning import filter_not_null
from tillbook.operators.dashboard import RECENT_DAYS, with_kpi_labels
from tillbook.operators.date_ranges import RANGE_COLUMNS, DailySparseTable
from tillbook.operators.filters import ALL_COUNTRIES
from tillbook.operators.joins import lookup_join
from tillbook.operators.partitions import repartition_without_coalescing
from tillbook.operators.revenue import (
    daily_revenue,
    peak_day_sort_key,
    rank_countries,
    roll_up_revenue,
)
from tillbook.sources.scratch import materialize_with_metrics

RECENT_VIEW = "Recent (recommended)"
FULL_VIEW = "Full history"
FILTER_COLUMNS = [*RANGE_COLUMNS, "country"]


class _DailyCountrySales:
    """Revenue per country and day, and the date range it covers."""

    def __init__(self, lines: DataFrame):
        epoch_day = unix_date("sale_date")
        self.country_days, date_bounds = materialize_with_metrics(
            daily_revenue(lines, ["country"]),
            first=F.min(epoch_day),
            last=F.max(epoch_day),
        )
        self._first = date_bounds["first"] or 0
        self._last = date_bounds["last"] or 0
        self.days = self._last - self._first + 1

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Apply defaults, order the date bounds and clamp them to the data; a null country means all countries."""
        min_date = date_from_unix_date(lit(self._first))
        max_date = date_from_unix_date(lit(self._last))
        start = coalesce("start_date", min_date)
        end = coalesce("end_date", max_date)
        return requests.select(
            "request_id",
            greatest(least(start, end), min_date).alias("first_day"),
            least(greatest(start, end), max_date).alias("last_day"),
            nullif(col("country"), lit(ALL_COUNTRIES)).alias("country"),
            (coalesce("view_mode", lit(RECENT_VIEW)) == RECENT_VIEW).alias("recent"),
        )

    def by_country(self) -> DailySparseTable:
        """Build a sparse table for querying each country's revenue over any date range."""
        return DailySparseTable(
            filter_not_null(self.country_days, "country"),
            self.days,
            ["country"],
            revenue=money_sum("revenue"),
        )

    def by_choice(self) -> DailySparseTable:
        """Build a sparse table of revenue, trading days, peak day and latest day for each country and for "All"."""
        overall = roll_up_revenue(self.country_days, "sale_date").withColumn(
            "country", lit(ALL_COUNTRIES)
        )
        daily = self.country_days.filter(col("country") != ALL_COUNTRIES).unionByName(
            overall
        )
        return DailySparseTable(
            daily.withColumns(
                {
                    "days": lit(1),
                    "peak": peak_day_sort_key(),
                    "latest": col("sale_date"),
                }
            ),
            self.days,
            ["country"],
            revenue=money_sum("revenue"),
            days=F.sum("days"),
            peak=F.min("peak"),
            latest=F.max("latest"),
        )


def kpis_per_request(
    lines: DataFrame, requests: DataFrame, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Compute ``dashboard.kpi_summary`` for every request."""
    sales = _DailyCountrySales(lines)
    requests = sales.resolve(requests)
    sparse_table = sales.by_choice()
    join_keys = requests.drop("request_id").columns
    all_countries = lit(ALL_COUNTRIES)
    selected_country = coalesce("setting.country", all_countries)
    # Every step below groups by ``setting``, so they all reuse this shuffle.
    filter_settings = requests.select(struct(*join_keys).alias("setting")).distinct()
    countries = explode(array(selected_country, all_countries)).alias("country")
    ranges = filter_settings.select(
        "setting", "setting.first_day", "setting.last_day", countries
    )
    recent_start = when(col("setting.recent"), date_sub("latest", recent_days))
    view_ranges = (
        sparse_table.over(ranges)
        .groupBy("setting", "last_day")
        .agg(
            F.max(when(col("country") == selected_country, col("revenue"))).alias(
                "total"
            ),
            F.max(greatest("first_day", recent_start)).alias("first_day"),
        )
    )
    kpis = sparse_table.over(view_ranges.withColumn("country", all_countries))
    kpis = kpis.select("setting.*", "total", "revenue", "days", "peak.sale_date")
    return with_kpi_labels(
        lookup_join(requests, kpis, join_keys, "left").select(
            "request_id",
            zeroifnull("total").alias("total_revenue"),
            zeroifnull(daily_mean(col("revenue"), col("days"))).alias(
                "avg_daily_revenue"
            ),
            col("sale_date").alias("peak_day"),
        )
    )


def top_countries_per_request(
    lines: DataFrame, requests: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` countries by revenue for each request's date range and country filter."""
    sales = _DailyCountrySales(lines)
    requests = sales.resolve(requests)
    sparse_table = sales.by_country()

    all_country_revenue = sparse_table.over(
        repartition_without_coalescing(
            requests.filter("country IS NULL").select(*RANGE_COLUMNS).distinct(),
            "last_day",
        )
    )
    selected_country_revenue = sparse_table.over(
        requests.select(*FILTER_COLUMNS)
    ).withColumns({"rank_no": lit(1), "chosen": col("country")})
    rankings = (
        rank_countries(all_country_revenue, k, RANGE_COLUMNS)
        .unionByName(selected_country_revenue, allowMissingColumns=True)
        .groupBy(*RANGE_COLUMNS, "chosen")
        .agg(collect_list(struct("rank_no", "country", "revenue")).alias("ranking"))
        .withColumnRenamed("chosen", "country")
    )
    return lookup_join(requests, rankings, FILTER_COLUMNS).select(
        "request_id", inline("ranking")
    )
