"""Individual pipeline steps exposed as queries, for tracing how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from tillbook.functions import dates, money, parsing, segments
from tillbook.jobs import live_table
from tillbook.operators import (
    cleaning,
    columns,
    dashboard,
    feed,
    filters,
    ranking,
    revenue,
    rfm,
    scoring,
    trends,
)
from tillbook.operators.columns import cast_decimals_to_double
from tillbook.plans.inputs import DataFolder, output_store
from tillbook.schemas import (
    PARSED_LINES_SCHEMA,
    PRICE_TYPE,
    QUANTITY_TYPE,
    RAW_LINES_SCHEMA,
)
from tillbook.sources import tables, workbooks


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed lines from the valid workbooks without storing them."""
    return cast_decimals_to_double(
        workbooks.workbook_scan(spark, DataFolder(spark, data_dir).workbook_path)
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw history with its declared schema."""
    return DataFolder(spark, data_dir).history


def optional_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw live feed, or return an empty DataFrame if it is missing."""
    return DataFolder(spark, data_dir).live


def write_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of daily revenue by country and read it back."""
    daily_by_country = revenue.daily_revenue(
        DataFolder(spark, data_dir).lines, ["country"]
    )
    return cast_decimals_to_double(
        output_store(spark, out_dir).write_snapshot(
            "country_daily_revenue", daily_by_country
        )
    )


def append_live(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed's deliveries to the live table and read it back."""
    store = output_store(spark, out_dir)
    live_table.append_live(store, DataFolder(spark, data_dir).live)
    return tables.read_live_table(store)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight ledger columns from the live feed."""
    return columns.project_columns(
        DataFolder(spark, data_dir).live, RAW_LINES_SCHEMA.names
    )


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw history columns to match the clean table."""
    column_mapping = dict(
        zip(RAW_LINES_SCHEMA.names, PARSED_LINES_SCHEMA.names, strict=True)
    )
    return columns.standardize_names(
        DataFolder(spark, data_dir).history, column_mapping
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the parsed history, live feed and text export, keeping one source-specific column from each."""
    data = DataFolder(spark, data_dir)
    sources = {"sheet": data.history, "batch_id": data.live, "line_id": data.text_lines}
    return cast_decimals_to_double(
        columns.union_batches(
            *[
                cleaning.parse_lines(raw, [extra_col])
                for extra_col, raw in sources.items()
            ]
        )
    )


def with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of historical and live lines, parsed but not yet cleaned."""
    data = DataFolder(spark, data_dir)
    return cast_decimals_to_double(cleaning.union_with_live(data.history, data.live))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop historical lines with a null timestamp, quantity, price or customer ID."""
    parsed = cleaning.parse_lines(DataFolder(spark, data_dir).history)
    return cast_decimals_to_double(
        cleaning.drop_incomplete(parsed, require_customer=True)
    )


def positive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical lines with a positive quantity and price."""
    return cast_decimals_to_double(
        cleaning.filter_positive_lines(
            cleaning.parse_lines(DataFolder(spark, data_dir).history)
        )
    )


def date_range_filter(
    spark: SparkSession,
    data_dir: str,
    start: str = "2011-01-01",
    end: str = "2011-12-31",
) -> DataFrame:
    """Filter valid lines by date range."""
    return cast_decimals_to_double(
        filters.date_range_filter(DataFolder(spark, data_dir).lines, start, end)
    )


def country_filter(
    spark: SparkSession, data_dir: str, country: str = "Norvessa"
) -> DataFrame:
    """Filter valid lines by country."""
    return cast_decimals_to_double(
        filters.country_filter(DataFolder(spark, data_dir).lines, country)
    )


def trailing_days(
    spark: SparkSession, data_dir: str, days: int = dashboard.RECENT_DAYS
) -> DataFrame:
    """Return daily revenue for the trailing window used by the dashboard's recent view."""
    return cast_decimals_to_double(
        filters.trailing_days(DataFolder(spark, data_dir).daily, days)
    )


def before_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue before 2012."""
    return cast_decimals_to_double(
        filters.before_cutoff(DataFolder(spark, data_dir).daily)
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each line in the text export."""
    parsed = parsing.parse_timestamp(col("invoicedate"))
    return DataFolder(spark, data_dir).text_lines.select(
        "line_id", "invoicedate", parsed.alias("invoice_ts")
    )


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed quantity and price of each line in the text export."""
    text_lines = DataFolder(spark, data_dir).text_lines.select(
        "line_id", "quantity", "price"
    )
    units = parsing.parse_number(text_lines.quantity, QUANTITY_TYPE)
    unit_price = parsing.parse_number(text_lines.price, PRICE_TYPE)
    return cast_decimals_to_double(
        text_lines.withColumns({"units": units, "unit_price": unit_price})
    )


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized customer ID of each line in the text export."""
    normalized_id = parsing.parse_customer_id(col("customer_id"))
    return DataFolder(spark, data_dir).text_lines.select(
        "line_id", "customer_id", normalized_id.alias("plain_id")
    )


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total of each historical line, which is negative for returns."""
    lines = cleaning.parse_lines(DataFolder(spark, data_dir).history)
    total = money.line_total(lines.quantity, lines.unit_price)
    return cast_decimals_to_double(
        lines.select("invoice_no", "stock_code", total.alias("line_total"))
    )


def day_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw historical rows per calendar day."""
    history = DataFolder(spark, data_dir).history
    return history.groupBy(
        dates.truncate_to_day(history.invoicedate).alias("sale_date")
    ).agg(count("*").alias("raw_rows"))


def year_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text export lines per year to help detect mistyped dates."""
    lines = cleaning.parse_lines(DataFolder(spark, data_dir).text_lines)
    return lines.groupBy(dates.extract_year(lines.invoice_ts).alias("sale_year")).agg(
        count("*").alias("raw_rows")
    )


def shift_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live line with its expected arrival deadline (invoice time plus the late threshold)."""
    due_at = dates.shift_timestamp(col("invoicedate"), days=feed.LATE_THRESHOLD_DAYS)
    return DataFolder(spark, data_dir).live.select(
        "batch_id", "invoice", "invoicedate", due_at.alias("due_at")
    )


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live lines by arrival delay in whole days, excluding lines dated after their arrival."""
    live = DataFolder(spark, data_dir).live.filter("invoicedate <= arrived_at")
    delay_days = dates.elapsed_days(live.invoicedate, live.arrived_at)
    return live.groupBy(delay_days.alias("days_waited")).agg(
        count("*").alias("raw_rows")
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue across all valid lines."""
    return cast_decimals_to_double(
        revenue.total_revenue(DataFolder(spark, data_dir).lines)
    )


def avg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average revenue across all days with sales."""
    return cast_decimals_to_double(
        revenue.avg_daily_revenue(DataFolder(spark, data_dir).daily)
    )


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest revenue."""
    return cast_decimals_to_double(revenue.peak_day(DataFolder(spark, data_dir).daily))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest sale dates."""
    return revenue.date_bounds(DataFolder(spark, data_dir).lines)


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three KPI labels for the full-history view."""
    data = DataFolder(spark, data_dir)
    kpis = dashboard.kpi_summary(data.lines, data.daily, recent_days=None)
    return kpis.select("total_label", "avg_label", "peak_label")


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by country."""
    return cast_decimals_to_double(
        revenue.country_revenue(DataFolder(spark, data_dir).lines)
    )


def country_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries with sales, in sorted order."""
    return revenue.country_list(DataFolder(spark, data_dir).lines)


def rolling_mean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with a moving average over seven trading days, null for the first six."""
    return cast_decimals_to_double(
        trends.rolling_mean_full(DataFolder(spark, data_dir).daily)
    )


def rolling_mean_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with a moving average over up to seven trading days."""
    return cast_decimals_to_double(
        trends.rolling_mean_partial(DataFolder(spark, data_dir).daily)
    )


def live_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the live feed."""
    return feed.count_live_rows(DataFolder(spark, data_dir).live)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twenty live rows."""
    return feed.latest_transactions(DataFolder(spark, data_dir).live)


def analysis_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference timestamp used to compute recency."""
    return rfm.analysis_instant(DataFolder(spark, data_dir).history_lines)


def customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days since each customer's last purchase."""
    return rfm.customer_recency(DataFolder(spark, data_dir).history_lines)


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices per customer."""
    return rfm.customer_frequency(DataFolder(spark, data_dir).history_lines)


def customer_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total spend per customer."""
    return cast_decimals_to_double(
        rfm.customer_monetary(DataFolder(spark, data_dir).history_lines)
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase, order count and spend, sorted by spend descending."""
    totals = rfm.customer_totals(DataFolder(spark, data_dir).history_lines)
    return cast_decimals_to_double(ranking.sort_rows(totals, [desc("monetary")]))


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by order count, breaking ties lexicographically by customer ID."""
    return ranking.ordinal_rank(
        customer_frequency(spark, data_dir),
        "frequency",
        "customer_id",
        "frequency_rank",
    )


def value_quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency score from value quantiles."""
    return scoring.value_quantile_score(customer_recency(spark, data_dir), "recency")


def rank_quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's frequency score from rank quantiles."""
    return scoring.rank_quantile_score(
        customer_frequency(spark, data_dir), "frequency", "customer_id"
    )


def _count_by_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_customers = DataFolder(spark, data_dir).segments
    return scored_customers.groupBy("r_score", "f_score", "m_score").agg(
        count("*").alias("customers")
    )


def rfm_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per three-digit RFM code."""
    score_counts = _count_by_rfm_scores(spark, data_dir)
    code = segments.rfm_code(
        score_counts.r_score, score_counts.f_score, score_counts.m_score
    )
    return score_counts.select(code.alias("rfm_code"), "customers")


def assign_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and assigned segment for each combination of RFM scores."""
    score_counts = _count_by_rfm_scores(spark, data_dir)
    return score_counts.withColumn(
        "segment",
        segments.assign_segment(
            score_counts.r_score, score_counts.f_score, score_counts.m_score
        ),
    )
