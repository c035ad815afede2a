"""Many-to-one joins that handle heavily skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillbook.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_SETTING = "spark.tillbook.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.tillbook.rowsPerTask"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 2_000_000

# A key outside the 100,000 most frequent has less than 1/100,000 of the rows and is joined without salting.
MAX_SALTED_KEYS = 100_000
FIELD_OVERHEAD_BYTES = 16
# Up to this many keys are pushed down as scan predicates; larger key sets use a join.
MAX_PUSHDOWN_KEYS = 256


def rows_per_task(df: DataFrame) -> int:
    """Return the target number of rows per task for a single key."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )


def _payload_bytes_sql(field: StructField) -> str:
    """Build a SQL expression that estimates a value's size in bytes, excluding fixed overhead."""
    if isinstance(field.dataType, StringType | BinaryType):
        return f"zeroifnull(octet_length(`{field.name}`))"
    if isinstance(field.dataType, AtomicType):
        return "0"
    return f"zeroifnull(octet_length(to_json(`{field.name}`)))"


class _MeasuredFrame(NamedTuple):
    rows: DataFrame
    is_small: bool
    has_null_key: bool


def _materialize_and_measure(df: DataFrame, keys: Sequence[str] = ()) -> _MeasuredFrame:
    """Materialize ``df``, checking in the same pass for null keys and whether it is small enough to broadcast."""
    row_bytes_sql = " + ".join(
        [
            str(FIELD_OVERHEAD_BYTES * len(df.columns)),
            *map(_payload_bytes_sql, df.schema),
        ]
    )
    null_key_sql = " OR ".join(["false", *[f"`{key}` IS NULL" for key in keys]])
    materialized, metrics = materialize_with_metrics(
        df,
        bytes=F.expr(f"sum({row_bytes_sql})"),
        nulls=F.expr(f"count_if({null_key_sql})"),
    )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return _MeasuredFrame(
        materialized, (metrics["bytes"] or 0) <= max_bytes, metrics["nulls"] > 0
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if its measured size is within the threshold."""
    materialized, is_small, _ = _materialize_and_measure(df)
    return broadcast(materialized) if is_small else materialized


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, equality_op: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{alias}`" for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns using null-safe equality."""
    return _join(left, right, keys, how, "<=>")


class HotKeys:
    """Detects and salts skewed join keys that have too many rows for one task."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        # Hashing bounds the broadcast size regardless of key length. A collision only salts an extra key.
        self._hash = xxhash64(
            *[
                col(key).try_cast(rows.schema[key].dataType.simpleString())
                for key in keys
            ]
        )
        num_salts = ceil(count("*") / rows_per_task(rows)).cast("int").alias("_parts")
        hot_keys = (
            rows.groupBy(self._hash.alias("_hash"))
            .agg(num_salts)
            .filter("_parts > 1")
            .orderBy(desc("_parts"))
        )
        self._parts = broadcast(materialize(hot_keys.limit(MAX_SALTED_KEYS)))

    def _with_parts(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self._parts, self._hash == col("_hash"), "left")
            .drop("_hash")
            .fillna({"_parts": 1})
        )

    def split(self, rows: DataFrame) -> DataFrame:
        """Add the salt column ``_part``, which distributes a hot key's rows by their source partition ID.

        Unlike a row hash, this also distributes identical rows, and unlike a random salt, it is
        deterministic across task retries.
        """
        return (
            self._with_parts(rows)
            .withColumn("_part", spark_partition_id() % col("_parts"))
            .drop("_parts")
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup row once for every ``_part`` salt that ``split`` can assign."""
        return (
            self._with_parts(lookup)
            .withColumn("_part", F.expr("explode(sequence(0, _parts - 1))"))
            .drop("_parts")
        )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    A small lookup is broadcast. A large one is shuffled, with hot keys salted across several tasks.
    """
    lookup, is_small, has_null_key = _materialize_and_measure(lookup, keys)
    # Plain equality is faster, and equivalent when the lookup has no null keys.
    equality_op = "<=>" if has_null_key else "="
    if is_small:
        return _join(rows, broadcast(lookup), keys, how, equality_op)
    hot_keys = HotKeys(rows, keys)
    return _join(
        hot_keys.split(rows), hot_keys.copy(lookup), [*keys, "_part"], how, equality_op
    ).drop("_part")


def _any_of(predicates: Sequence[Column]) -> Column:
    if len(predicates) <= 1:
        return predicates[0] if predicates else lit(False)
    return _any_of(predicates[::2]) | _any_of(predicates[1::2])


def filter_by_matching_keys(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Filter a stored table to rows whose ``key`` occurs in ``incoming``, using null-safe equality.

    Small key sets are pushed down as one predicate per key. Parquet checks these, unlike an IN list, against
    each page's min/max statistics, so only the matching pages are read from a table sorted by the key.
    """
    keys = incoming.select(key).distinct()
    collected_keys = keys.limit(MAX_PUSHDOWN_KEYS + 1).collect()
    if len(collected_keys) > MAX_PUSHDOWN_KEYS:
        return lookup_join(stored, keys, [key], "semi")
    key_column = col(key)
    return stored.filter(
        _any_of([key_column.eqNullSafe(value) for (value,) in collected_keys])
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's row in ``summary``, or to the single summary row if ``group_by`` is empty."""
    if group_by:
        return lookup_join(rows, summary, group_by)
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def with_group_aggregates(
    rows: DataFrame, group_by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without a window, which would process each group in a single task."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if group_by:
        rows = materialize(rows)
        return lookup_join(rows, rows.groupBy(*group_by).agg(*agg_exprs), group_by)
    # Collect global aggregates in the same pass, as strings to avoid time zone conversion.
    rows, metrics = materialize_with_metrics(
        rows, **{name: expr.cast("string") for name, expr in aggregates.items()}
    )
    agg_schema = rows.agg(*agg_exprs).schema
    return rows.withColumns(
        {
            field.name: lit(metrics[field.name]).cast(field.dataType)
            for field in agg_schema
        }
    )
