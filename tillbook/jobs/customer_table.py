"""Maintain each customer's last purchase, order count and spend with merge-on-read upserts.

An upsert appends a new revision for each changed customer without rewriting existing rows.
Readers select the latest revision per customer, and periodic compaction drops older ones. Files
are sorted by customer ID, so a small batch reads only the Parquet pages containing its customers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, max_by, struct, when, zeroifnull

from tillbook.operators.cleaning import clean_lines, filter_not_null
from tillbook.operators.columns import union_batches
from tillbook.operators.joins import null_safe_join, filter_by_matching_keys
from tillbook.operators.rfm import combine_totals, customer_totals, live_orders
from tillbook.schemas import MONEY_TYPE
from tillbook.sources.scratch import materialize
from tillbook.sources.store import Draft, Run, Store

CUSTOMER_TABLE = "customer_metrics"
CUSTOMER_REVISION_SCHEMA = (
    "customer_id string, last_purchase timestamp_ntz, frequency bigint, "
    f"monetary {MONEY_TYPE.simpleString()}, change_type string, revision bigint"
)

# Tracks live orders already counted, so a redelivered order adds to spend but not to the order count.
ORDER_TABLE = "counted_orders"
ORDER_KEYS = ["batch_id", "customer_id", "invoice_no"]


def _read_revisions(store: Store) -> DataFrame:
    return store.read(CUSTOMER_TABLE, CUSTOMER_REVISION_SCHEMA)


def _stage_revision(store: Store, customers: DataFrame) -> Draft:
    revisions = customers.withColumn("revision", lit(store.release_no).cast("bigint"))
    return store.draft(CUSTOMER_TABLE, revisions, append=True, sort_by=["customer_id"])


def _latest(revisions: DataFrame) -> DataFrame:
    value_cols = revisions.drop("customer_id").columns
    return revisions.groupBy("customer_id").agg(
        *[max_by(name, "revision").alias(name) for name in value_cols]
    )


def read_customers(store: Store) -> DataFrame:
    """Return the latest row per customer. ``change_type`` shows whether the live feed inserted or updated it."""
    return _latest(_read_revisions(store)).drop("revision")


def initialize_customers(store: Store, history: DataFrame) -> None:
    """Initialize the customer table from the raw history if it does not exist yet."""
    if CUSTOMER_TABLE not in store.tables():
        totals = customer_totals(clean_lines(history)).withColumn(
            "change_type", lit("unchanged")
        )
        store.publish(_stage_revision(store, totals.repartitionByRange("customer_id")))


def _merge_customer_metrics(revisions: DataFrame, deltas: DataFrame) -> DataFrame:
    matched_revisions = filter_by_matching_keys(revisions, deltas, "customer_id")
    current_metrics = _latest(matched_revisions).select(
        "customer_id", struct("*").alias("old")
    )
    return deltas.join(current_metrics, "customer_id", "left").select(
        "customer_id",
        greatest("old.last_purchase", "last_purchase").alias("last_purchase"),
        (zeroifnull("old.frequency") + col("frequency")).alias("frequency"),
        (zeroifnull("old.monetary") + col("monetary"))
        .cast(MONEY_TYPE)
        .alias("monetary"),
        when(col("old.change_type") != "inserted", "updated")
        .otherwise("inserted")
        .alias("change_type"),
    )


def upsert_customers(store: Store, new_live: DataFrame, run: Run) -> None:
    """Upsert customer metrics from raw live lines. Idempotent per ``run``."""
    if store.has_applied(CUSTOMER_TABLE, run):
        return
    orders = materialize(live_orders(clean_lines(new_live, keep=["batch_id"])))
    existing_orders = filter_by_matching_keys(
        store.read(ORDER_TABLE, orders.select(*ORDER_KEYS).schema), orders, "batch_id"
    )
    new_orders = null_safe_join(
        filter_not_null(orders, "invoice_no").select(*ORDER_KEYS),
        existing_orders,
        ORDER_KEYS,
        "anti",
    )
    staged_orders = store.draft(
        ORDER_TABLE, new_orders, append=True, sort_by=["batch_id"]
    )
    spend = orders.withColumn("frequency", lit(0))
    order_counts = staged_orders.rows.withColumn("frequency", lit(1))
    merged_metrics = _merge_customer_metrics(
        _read_revisions(store),
        materialize(combine_totals(union_batches(spend, order_counts))),
    )
    store.publish(_stage_revision(store, merged_metrics), staged_orders, run=run)
    store.compact_when_due(CUSTOMER_TABLE, fold=_latest)
    store.compact_when_due(ORDER_TABLE)
