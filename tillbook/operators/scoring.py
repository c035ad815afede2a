"""Score numeric columns by exact quantile binning, over groups of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    log1p,
    rint,
    row_number,
    signum,
    spark_partition_id,
    struct,
    when,
)

from tillbook.operators.joins import join_group_summary, lookup_join, rows_per_task
from tillbook.operators.ranking import with_position
from tillbook.sources.scratch import materialize, materialize_with_metrics

# Range buckets per factor of e. The log scale keeps the total bucket count bounded for any input values.
NUM_RANGE_BUCKETS = 256


@dataclass(frozen=True)
class ScoreSpec:
    """Specification for deriving the ``score`` column from a numeric ``column``.

    With a ``tie_break`` column, ties are ordered by its string value and may get different scores.
    Otherwise, tied rows all get the score of their minimum rank. ``reverse`` scores smaller values higher.
    """

    column: str
    score: str
    tie_break: str | None = None
    reverse: bool = False

    @property
    def cuts(self) -> str:
        """Name of the array column of cut points: the maximum sort key of each bin except the last."""
        return f"_cuts_{self.score}"

    def key(self) -> Column:
        """Build the sort key from the value and the tiebreaker."""
        tiebreaker = col(self.tie_break).cast("string") if self.tie_break else lit("")
        return struct(col(self.column).alias("value"), tiebreaker.alias("tie"))

    def score_of(self, sort_key: Column, bins: int) -> Column:
        """Compute a row's score from the number of cut points its sort key exceeds."""
        bin_index = sum(
            (sort_key > get(self.cuts, index)).cast("int") for index in range(bins - 1)
        )
        return when(
            col(self.column).isNotNull(),
            bins - bin_index if self.reverse else 1 + bin_index,
        )


def _find_bin_boundary_rows(
    df: DataFrame, order_by: Sequence[str], bins: int, by: Sequence[str]
) -> DataFrame:
    """Find the last row of each bin except the highest.

    Row counts per range bucket (``_band``) locate the boundaries, so only buckets containing one are sorted.
    """
    window = Window.partitionBy(*by)
    bucket_keys = [*by, "_band"]
    counts = {
        "_all": F.sum("count").over(window),
        "_up_to": F.sum("count").over(window.orderBy("_band")),
    }
    positions_sql = f"transform(sequence(1, {bins - 1}), bin -> 1 + bin * (_all - 1) div {bins} - (_up_to - count))"
    buckets = df.groupBy(*bucket_keys).count().withColumns(counts)
    buckets = buckets.withColumn(
        "_places", expr(f"filter({positions_sql}, place -> place BETWEEN 1 AND count)")
    )
    buckets, metrics = materialize_with_metrics(
        buckets.filter("size(_places) > 0"), largest=F.max("count")
    )
    candidates = lookup_join(df, buckets.select(*bucket_keys, "_places"), bucket_keys)
    if (metrics["largest"] or 0) <= rows_per_task(df):
        ranked_df = candidates.withColumn(
            "position",
            row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_by)),
        )
    else:
        # The partition ID is appended to the sort key only so that a hot key can span several range partitions.
        ranked_df = with_position(
            candidates.withColumn("_source", spark_partition_id()),
            [*order_by, "_source"],
            bucket_keys,
        )
    return ranked_df.withColumn("_place", explode("_places")).filter(
        "position = _place"
    )


def _find_cut_points(
    df: DataFrame, specs: Sequence[ScoreSpec], bins: int, by: Sequence[str]
) -> DataFrame:
    """Return one row per group with the cut points of every spec, by exploding each input row once per spec."""
    # Each spec gets its own value column to preserve its data type. The column is null on other specs' rows.
    value_cols = [f"_value_{spec.score}" for spec in specs]
    spec_conditions = [col("_scale") == index for index in range(len(specs))]
    sort_keys = [
        when(condition, spec.key())
        for condition, spec in zip(spec_conditions, specs, strict=True)
    ]
    exploded_df = df.withColumn("_scale", explode(lit(list(range(len(specs)))))).select(
        *by,
        "_scale",
        *[
            key["value"].alias(name)
            for key, name in zip(sort_keys, value_cols, strict=True)
        ],
        coalesce(*[key["tie"] for key in sort_keys]).alias("tie"),
    )
    value = coalesce(*[col(name).cast("double") for name in value_cols])
    exploded_df = exploded_df.withColumn(
        "_band", rint(signum(value) * log1p(F.abs(value)) * NUM_RANGE_BUCKETS) + 0.0
    )
    boundary_rows = _find_bin_boundary_rows(
        exploded_df.filter("_band IS NOT NULL"),
        [*value_cols, "tie"],
        bins,
        [*by, "_scale"],
    )
    cut_points = [
        collect_list(when(condition, struct(col(name).alias("value"), "tie"))).alias(
            spec.cuts
        )
        for condition, name, spec in zip(
            spec_conditions, value_cols, specs, strict=True
        )
    ]
    return boundary_rows.groupBy(*by).agg(*cut_points)


def quantile_scores(
    df: DataFrame, specs: Sequence[ScoreSpec], bins: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Score every row from 1 to ``bins`` for each spec, within its group. Null values get a null score.

    Position k of n falls in bin max(1, ceil(bins * (k - 1) / (n - 1))). This bins at interpolated
    quantiles and differs from ``ntile``. Only the bin boundaries are located; rows are then scored
    by comparison with those cut points, without a global sort.
    """
    if bins < 2:
        raise ValueError(f"Scoring needs at least two bins, not {bins}")
    scores = {spec.score: spec.score_of(spec.key(), bins) for spec in specs}
    return (
        join_group_summary(df, _find_cut_points(df, specs, bins, by), by)
        .withColumns(scores)
        .drop(*[spec.cuts for spec in specs])
    )


def value_quantile_score(
    df: DataFrame, column: str, bins: int = 5, reverse: bool = True
) -> DataFrame:
    """Add ``score``, the quantile bin of each value. Equal values get the same score."""
    return quantile_scores(
        materialize(df), [ScoreSpec(column, "score", reverse=reverse)], bins
    )


def rank_quantile_score(
    df: DataFrame, column: str, tie_break: str, bins: int = 5
) -> DataFrame:
    """Add ``score``, the quantile bin of each row's rank. Bins are evenly sized even when values tie."""
    return quantile_scores(
        materialize(df), [ScoreSpec(column, "score", tie_break)], bins
    )
