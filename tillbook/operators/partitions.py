"""Repartitioning for workloads that are far larger than Spark can estimate from the input size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from tillbook.sources.splits import get_rows_in_memory

PROBES_PER_TASK = 100
RANGES_PER_TASK = 1_000
# A split may hold this many times ``get_rows_in_memory`` rows before a shuffle is worth its cost.
SPLIT_TOLERANCE = 3
# Above this many output partitions, Spark buffers a whole split in memory instead of streaming the shuffle to disk.
BYPASS_MERGE_THRESHOLD_SETTING = "spark.shuffle.sort.bypassMergeThreshold"
DEFAULT_BYPASS_MERGE_THRESHOLD = 200


def repartition_without_coalescing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into all shuffle partitions, preventing AQE from coalescing the small ones."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def task_count(df: DataFrame) -> int:
    """Return a stored table's input split count or the number of cores, whichever is greater."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored table by ``keys`` only if it has fewer input splits than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def split_oversized_partitions(
    df: DataFrame, gather_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a scan to about ``get_rows_in_memory`` rows per task if any split far exceeds that limit.

    Rows are counted per split, since size on disk is a poor estimate and a large row group cannot be split.
    Rows are distributed in contiguous ranges by scan position, which also splits a single day or identical rows.
    The input must not come from a shuffle, or a task retry could assign different positions.
    If all rows fit in one task and ``gather_by`` is given, they are rebalanced by those columns instead.
    """
    sc = df.sparkSession.sparkContext
    row_limit = get_rows_in_memory(df.sparkSession)
    split_counts = (
        df.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    total_rows, max_split_rows = split_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if gather_by and (total_rows or 0) <= row_limit:
        return df.hint("rebalance", *gather_by)
    if not total_rows or max_split_rows <= SPLIT_TOLERANCE * row_limit:
        return df
    num_tasks = max(math.ceil(total_rows / row_limit), sc.defaultParallelism)
    bypass_threshold = int(
        sc.getConf().get(
            BYPASS_MERGE_THRESHOLD_SETTING, str(DEFAULT_BYPASS_MERGE_THRESHOLD)
        )
    )
    range_size = math.ceil(row_limit / RANGES_PER_TASK)
    with_range_id = df.withColumn(
        "_stretch", expr(f"monotonically_increasing_id() div {range_size}")
    )
    if num_tasks <= bypass_threshold:
        return with_range_id.repartition(num_tasks, "_stretch").drop("_stretch")
    # AQE splits rebalanced partitions further based on their runtime size.
    return with_range_id.hint("rebalance", bypass_threshold, "_stretch").drop(
        "_stretch"
    )


def has_many_groups(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether a plain aggregation by ``keys`` could give a task more than ``get_rows_in_memory`` groups.

    This covers both map-side tasks and post-shuffle tasks, where Spark coalesces partitions down to one per core.
    """
    spark = df.sparkSession
    key_hashes = df.select(
        spark_partition_id().alias("split"), xxhash64(*keys).alias("key")
    )
    group_counts = key_hashes.groupBy("split").agg(
        approx_count_distinct("key").alias("groups")
    )
    total_groups, max_split_groups = group_counts.agg(
        F.sum("groups"), F.max("groups")
    ).first()
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return bool(total_groups) and max(
        max_split_groups, total_groups / num_tasks
    ) > get_rows_in_memory(spark)


def aggregate_in_bounded_partitions(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)`` for high-cardinality ``keys`` with nearly as many groups as rows.

    By default, Spark holds all keys of an input split in memory, then all keys of the partitions it coalesces
    by compressed size. To avoid this, the input is first repartitioned to about ``get_rows_in_memory`` rows per task.
    Hot keys that would fill a task on their own still use map-side aggregation. Sampling identifies those keys
    and sets the task count; it affects only where rows are aggregated, not the result.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    samples_per_task = min(PROBES_PER_TASK, get_rows_in_memory(spark))
    sample_counts = (
        df.sample(samples_per_task / get_rows_in_memory(spark), seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    sample_size, hot_hashes = sample_counts.agg(
        F.sum("count"), collect_list(when(col("count") > samples_per_task, col("key")))
    ).first()
    num_tasks = max(
        math.ceil((sample_size or 0) / samples_per_task),
        spark.sparkContext.defaultParallelism,
    )
    if not hot_hashes:
        return aggregate(df.repartition(num_tasks, *keys))
    return aggregate(
        df.filter(~key_hash.isin(hot_hashes)).repartition(num_tasks, *keys)
    ).unionByName(aggregate(df.filter(key_hash.isin(hot_hashes))))
