"""Exact ranks, running totals and quantiles over groups of any size.

A window would sort each group in a single task. Instead, rows are range-partitioned so that a large
group spans many partitions, and each partition is offset by the counts and totals of those before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from tillbook.operators.joins import broadcast_if_small, null_safe_join
from tillbook.schemas import MONEY_TYPE
from tillbook.sources.scratch import materialize


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sort by ``keys``, breaking ties on all columns so that the order is deterministic."""
    return df.orderBy(*keys, *df.columns)


def top_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    k: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows overall or per group, with a 1-based ``rank_no``.

    Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    rank_no = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    if group_by:
        return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)
    return df.orderBy(*order_by).limit(k).withColumn("rank_no", rank_no)


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    group_by: Sequence[str] = (),
    amount: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the group's row count as ``population``.

    With ``amount``, also add that column's ``running_total`` up to and including the row, and the
    group's ``grand_total``. Rows that tie on ``order_by`` go to the same task, so end it with a unique column.
    """
    # Range boundaries are sampled, so both consumers must read the same materialized copy.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    range_keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    agg_exprs = [count("*").alias("_rows"), F.min("_row").alias("_first_row")]
    offset_columns = {
        "_shift": zeroifnull(F.sum("_rows").over(preceding_window))
        - col("_first_row")
        + 1,
        "population": F.sum("_rows").over(group_window),
    }
    output_columns = {"position": col("_row") + col("_shift")}
    if amount:
        dtype = df.schema[amount].dataType
        running_window = (
            Window.partitionBy(*range_keys)
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        agg_exprs.append(F.sum(amount).alias("_amount"))
        offset_columns["_carried"] = zeroifnull(
            F.sum("_amount").over(preceding_window)
        ).cast(dtype)
        offset_columns["grand_total"] = F.sum("_amount").over(group_window).cast(dtype)
        output_columns["running_total"] = (
            col("_carried") + F.sum(amount).over(running_window).cast(dtype)
        ).cast(dtype)
    range_offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*agg_exprs)
        .withColumns(offset_columns)
        .select(*range_keys, *offset_columns)
    )
    ranked = null_safe_join(
        partitioned, broadcast_if_small(range_offsets), range_keys
    ).withColumns(output_columns)
    return ranked.drop("_range", "_row", "_shift", "_carried")


def ordinal_rank(
    df: DataFrame, column: str, tie_break: str, name: str = "rank"
) -> DataFrame:
    """Assign unique, consecutive ranks from 1, ascending by ``column`` and then ``tie_break``."""
    return (
        with_position(df, [column, tie_break])
        .withColumnRenamed("position", name)
        .drop("population")
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    num_buckets: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantile boundaries for each integer or decimal column, using linear interpolation.

    Returns one row per group, ``metric`` (the column name) and ``edge_no``, from 0 (the minimum) to
    ``num_buckets`` (the maximum). Equal values are aggregated into counts before sorting; nulls are ignored.
    """
    values = df.unpivot(group_by, columns, "metric", "value").filter(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy(*group_by, "metric", "value").count()
    cumulative_counts = with_position(
        value_counts, ["value"], [*group_by, "metric"], amount="count"
    )
    # Positions are scaled by num_buckets so that every edge falls on an integer. A run of equal
    # values gets full weight for an edge inside it, and less as the distance to the edge grows.
    edge_position = col("edge_no") * (col("grand_total") - 1)
    run_start = (col("running_total") - col("count")) * num_buckets
    run_end = (col("running_total") - 1) * num_buckets
    weight = num_buckets - greatest(
        run_start - edge_position, edge_position - run_end, lit(0)
    )
    weighted_sum = F.sum(
        col("value").cast(MONEY_TYPE) * weight.cast("decimal(4,0)")
    ).cast("decimal(34,7)")
    return (
        cumulative_counts.withColumn(
            "edge_no", explode(sequence(lit(0), lit(num_buckets)))
        )
        .filter(weight > 0)
        .groupBy(*group_by, "metric", "edge_no")
        .agg((weighted_sum / num_buckets).alias("edge_value"))
    )


def exact_medians(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Return one row per group with ``median_<column>``, averaging the two middle values for even counts."""
    medians = exact_quantiles(df, columns, 2, group_by).filter("edge_no = 1")
    return medians.groupBy(*group_by).agg(
        *[
            F.max(when(col("metric") == name, col("edge_value"))).alias(
                f"median_{name}"
            )
            for name in columns
        ]
    )
