"""Select, rename and align columns."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(available: Collection[str], required: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` listing all missing required columns, if there are any."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"Missing columns: {', '.join(missing)} (found: {', '.join(available)})"
        )


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the given columns, in order."""
    require_columns(df.columns, columns)
    return df.select(*columns)


def deduplicate_columns(df: DataFrame) -> DataFrame:
    """Drop columns with duplicate names, keeping the first occurrence."""
    names = df.columns
    if len(set(names)) == len(names):
        return df
    by_position = df.toDF(*[f"_{position}" for position in range(len(names))])
    return by_position.select(
        [col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def standardize_names(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using ``mapping``, keeping the first column when names collide."""
    names = [mapping.get(name, name) for name in df.columns]
    return deduplicate_columns(df if names == df.columns else df.toDF(*names))


def normalize_header(header: str) -> str:
    """Lowercase a header and replace spaces with underscores: "Customer ID" becomes ``customer_id``."""
    return header.lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Apply ``normalize_header`` to every column name."""
    return standardize_names(df, {name: normalize_header(name) for name in df.columns})


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, as the last step before charting or exporting a result."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
