"""Aggregate daily metrics over many date ranges at once using an equi-join.

Days are rolled up into aligned blocks of 1, 2, 4, ... days. Any range is the union of at most two
blocks of each size, so even a long range joins to only about twenty rows, whereas a range join would
compare every range with every day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    expr,
    length,
    lit,
    sequence,
    when,
)

from tillbook.operators.joins import broadcast_if_small

RANGE_COLUMNS = ["first_day", "last_day"]


def _explode_block_levels(num_days: Column) -> Column:
    """Generate one row per level whose block size (2 ** level) is at most ``num_days``."""
    return explode(sequence(lit(0), length(F.bin(num_days)) - 1))


def _covering_blocks(ranges: DataFrame) -> DataFrame:
    # At each level, blocks low to high - 1 lie fully inside the range. A block at an odd boundary has no
    # sibling in the range to merge with at the next level, so it is emitted at this level.
    level_bounds = (
        ranges.withColumn(
            "level", _explode_block_levels(datediff("last_day", "first_day") + 1)
        )
        .withColumn("low", expr("-shiftright(-unix_date(first_day), level)"))
        .withColumn("high", expr("shiftright(unix_date(last_day) + 1, level)"))
        .filter("low < high")
    )
    low, high = col("low"), col("high")
    boundary_blocks = array(when(low % 2 != 0, low), when(high % 2 != 0, high - 1))
    return level_bounds.select(
        *ranges.columns, "level", explode(boundary_blocks).alias("block")
    ).filter("block IS NOT NULL")


class DailySparseTable:
    """Daily metrics pre-aggregated for date range queries.

    ``daily`` must have ``sale_date``, the ``by`` columns and one column per metric. Pass each metric
    with the aggregate expression that merges its partial values, such as ``revenue=F.sum("revenue")``.
    """

    def __init__(
        self,
        daily: DataFrame,
        max_range_days: int,
        by: Sequence[str] = (),
        **aggregations: Column
    ):
        self._by = list(by)
        self._figures = [
            agg_expr.alias(name) for name, agg_expr in aggregations.items()
        ]
        self._blocks = broadcast_if_small(
            daily.withColumn("level", _explode_block_levels(lit(max_range_days)))
            .groupBy(
                *by,
                "level",
                expr("shiftright(unix_date(sale_date), level)").alias("block")
            )
            .agg(*self._figures)
        )

    def over(self, ranges: DataFrame) -> DataFrame:
        """Aggregate the metrics from ``first_day`` to ``last_day`` for each distinct row of ``ranges``.

        ``by`` columns present in ``ranges`` are used as join keys; the others produce one row per
        group. Ranges with no daily data are omitted. Ranges must not exceed ``max_range_days``.
        """
        join_keys = [name for name in self._by if name in ranges.columns]
        group_keys = [name for name in self._by if name not in join_keys]
        return (
            _covering_blocks(ranges.distinct())
            .join(self._blocks, [*join_keys, "level", "block"])
            .groupBy(*ranges.columns, *group_keys)
            .agg(*self._figures)
        )
