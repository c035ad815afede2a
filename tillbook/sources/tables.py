"""Read raw Parquet tables into their declared schemas, validating the schema of every file."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    lit,
    unix_millis,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillbook.functions.parsing import parse_number
from tillbook.operators.cleaning import as_text, as_timestamp
from tillbook.operators.columns import (
    require_columns,
    normalize_headers,
    normalize_header,
    union_batches,
)
from tillbook.schemas import (
    ARRIVING_LINES_SCHEMA,
    HISTORY_LINES_SCHEMA,
    LIVE_LINES_SCHEMA,
    LIVE_TABLE,
    PARSED_LINES_SCHEMA,
    PRICE_TYPE,
    QUANTITY_TYPE,
    RAW_LINES_SCHEMA,
    SOURCE_FILE_COLUMN,
    STORED_LIVE_LINES_SCHEMA,
    with_string_ids,
)
from tillbook.sources import parquet_decoder
from tillbook.sources.folders import Folder
from tillbook.sources.parquet_files import (
    FileGroup,
    list_file_groups,
    group_files_by_schema,
)
from tillbook.sources.store import Store, empty_table

AMOUNT_TYPES = {"quantity": QUANTITY_TYPE, "price": PRICE_TYPE}
PARSED_TO_RAW_NAMES = dict(
    zip(PARSED_LINES_SCHEMA.names, RAW_LINES_SCHEMA.names, strict=True)
)

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(parquet_decoder)


def _cast_to_declared_type(
    source_field: StructField | None, target_field: StructField
) -> Column:
    if source_field is None:
        return lit(None).cast(target_field.dataType)
    match source_field.dataType, target_field.dataType:
        case source_type, target_type if source_type == target_type:
            return col(source_field.name)
        case StringType(), NumericType() if target_field.name in AMOUNT_TYPES:
            # Round from the string's exact decimal value. A double is precise enough to round back to that result.
            return parse_number(
                col(source_field.name), AMOUNT_TYPES[target_field.name]
            ).cast(target_field.dataType)
        case NumericType() | StringType(), NumericType():
            return col(source_field.name).try_cast(target_field.dataType)
        case NumericType(), StringType():
            return as_text(source_field)
        case TimestampType() | DateType() | StringType(), TimestampNTZType():
            return as_timestamp(source_field)
    source_type = source_field.dataType.simpleString()
    target_type = target_field.dataType.simpleString()
    raise ValueError(
        f"Column {source_field.name} holds {source_type}, not {target_type}"
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, required: Sequence[str] | None = None
) -> DataFrame:
    """Conform ``df`` to ``schema``, matching columns by name regardless of case and order.

    Extra columns are dropped, and the first of any duplicate names is kept. A missing column raises an
    error if it is ``required`` (all are by default) and is otherwise filled with nulls. Timestamp and
    numeric strings are parsed, but string customer IDs remain strings because they may be non-numeric.
    """
    df = normalize_headers(df)
    if (
        set(PARSED_LINES_SCHEMA.names) <= set(df.columns)
        and "invoice" not in df.columns
    ):
        df = df.withColumnsRenamed(PARSED_TO_RAW_NAMES)
    source_fields = {field.name: field for field in df.schema}
    require_columns(source_fields, schema.names if required is None else required)
    schema = (
        with_string_ids(schema) if ("customer_id", "string") in df.dtypes else schema
    )

    def conform_column(field: StructField) -> Column | str:
        source_field = source_fields.get(field.name)
        types_match = (
            source_field is not None and source_field.dataType == field.dataType
        )
        return (
            field.name
            if types_match
            else _cast_to_declared_type(source_field, field).alias(field.name)
        )

    return df.select(*map(conform_column, schema))


def _source_file_column() -> Column:
    """Identify a row's source file by path and modification time, so a rewritten file gets a new identifier."""
    modified_ms = unix_millis(col("_metadata.file_modification_time"))
    return concat_ws("@", col("_metadata.file_path"), modified_ms).alias(
        SOURCE_FILE_COLUMN
    )


def decode_files(
    files_df: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Decode each Parquet file in a batch or streaming ``binaryFile`` DataFrame and conform it to ``schema``.

    Error messages include the file name.
    """
    fields = [field for field in schema if field.name != SOURCE_FILE_COLUMN]
    kinds = {True: ("time", "text"), False: ("whole", "number", "text")}
    variants = [
        (field.name, kind)
        for field in fields
        for kind in kinds[field.dataType == TimestampNTZType()]
    ]
    columns = {SOURCE_FILE_COLUMN: pa.string()} | {
        f"{name}_{kind}": parquet_decoder.FORMS[kind] for name, kind in variants
    }
    decoded_schema = from_arrow_schema(pa.schema(columns), prefer_timestamp_ntz=True)
    decode = partial(
        parquet_decoder.decode_batches,
        wanted=variants,
        required=required,
        schema=pa.schema(columns),
    )

    def coalesce_variants(field: StructField) -> Column:
        source_fields = [
            decoded_schema[f"{name}_{kind}"]
            for name, kind in variants
            if name == field.name
        ]
        return coalesce(
            *[
                _cast_to_declared_type(source_field, field)
                for source_field in source_fields
            ]
        )

    decoded_df = files_df.select(_source_file_column(), "content").mapInArrow(
        decode, decoded_schema
    )
    return decoded_df.withColumns(
        {field.name: coalesce_variants(field) for field in fields}
    ).select(*schema.names)


def _scan_group(
    spark: SparkSession, group: FileGroup, schema: StructType, required: Sequence[str]
) -> DataFrame:
    try:
        if not group.has_repeated_names():
            df = group.rows(spark)
            df = (
                df.select(_source_file_column(), "*")
                if SOURCE_FILE_COLUMN in schema.names
                else df
            )
            return conform_to_schema(df, schema, required)
        column_types = {
            normalize_header(field.name): field.type
            for field in reversed(list(group.columns))
        }
        require_columns(column_types, required)
        has_string_ids = "string" in str(column_types.get("customer_id"))
        return decode_files(
            group.contents(spark),
            with_string_ids(schema) if has_string_ids else schema,
            required,
        )
    except ValueError as error:
        raise type(error)(f"{error} in {group.files[0]}") from None


def union_raw(*dfs: DataFrame) -> DataFrame:
    """Union raw tables with ``union_batches``, casting customer IDs to string if any input has string IDs."""
    if any(("customer_id", "string") in df.dtypes for df in dfs):
        dfs = [
            df.withColumn("customer_id", col("customer_id").cast("string"))
            for df in dfs
        ]
    return union_batches(*dfs)


def parquet_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet table into ``schema``. Column names, order and types may vary between files.

    Each file is validated as in ``conform_to_schema``, since Spark would read a missing column as nulls.
    """
    required = schema.names if required is None else required
    return union_raw(
        *[
            _scan_group(spark, group, schema, required)
            for group in list_file_groups(spark, str(path))
        ]
    )


def optional_scan(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``parquet_scan``, but return an empty DataFrame if the folder is missing or empty."""
    if Folder(spark, path).is_vacant():
        return empty_table(spark, schema)
    return parquet_scan(spark, path, schema, required)


def compute_files_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file at ``path`` is added, removed or modified. Only metadata is read."""
    files_df = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "modificationTime", "length"))).first()[0]
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw sales history."""
    return parquet_scan(spark, path, HISTORY_LINES_SCHEMA, RAW_LINES_SCHEMA.names)


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Read newly arrived raw lines from the live feed, each tagged with its source file."""
    return parquet_scan(spark, path, ARRIVING_LINES_SCHEMA, RAW_LINES_SCHEMA.names)


def read_arrived_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Like ``read_arrivals``, but read only the given files and return customer IDs as strings."""
    schema = with_string_ids(ARRIVING_LINES_SCHEMA)

    def read_group(group: FileGroup) -> DataFrame:
        try:
            return _scan_group(spark, group, schema, RAW_LINES_SCHEMA.names)
        except AnalysisException as error:
            # Fall back to the Arrow decoder for types Spark's reader rejects, such as nanosecond timestamps.
            if not (error.getCondition() or "").startswith("PARQUET_TYPE_"):
                raise
            return decode_files(group.contents(spark), schema, RAW_LINES_SCHEMA.names)

    return (
        union_raw(*map(read_group, group_files_by_schema(spark, paths)))
        if paths
        else empty_table(spark, schema)
    )


def read_live_table(store: Store) -> DataFrame:
    """Read the raw rows of a store's live table. Customer IDs are cast to bigint unless some must remain strings."""
    df = store.read(LIVE_TABLE, STORED_LIVE_LINES_SCHEMA).select(
        *LIVE_LINES_SCHEMA.names
    )
    has_string_ids = store.built_from(LIVE_TABLE).get("text_ids")
    return (
        df
        if has_string_ids
        else df.withColumn("customer_id", col("customer_id").cast("bigint"))
    )


def read_live(
    spark: SparkSession, path: str | None, schema: StructType = LIVE_LINES_SCHEMA
) -> DataFrame:
    """Read the raw live feed from Parquet files (using ``schema``) or from a store's live table.

    Return an empty DataFrame if the feed does not exist yet.
    """
    if path is None:
        return empty_table(spark, schema)
    store = Store(spark, path)
    return (
        read_live_table(store)
        if store.exists()
        else optional_scan(spark, path, schema, RAW_LINES_SCHEMA.names)
    )
