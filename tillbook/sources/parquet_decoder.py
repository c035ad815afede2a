"""Decode whole Parquet files on executors, using each file's own schema.

Spark's reader applies one schema to all files, reads a missing column as nulls and cannot distinguish
duplicate column names. This decoder emits each requested column once per supported type category. The
category that matches the file's type holds the values, and the others are null.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq

FORMS = {
    "text": pa.string(),
    "whole": pa.int64(),
    "number": pa.float64(),
    "time": pa.timestamp("us"),
}
ROWS_PER_BATCH = 20_000


def _numeric_kind(dtype: pa.DataType) -> str | None:
    if pa.types.is_dictionary(dtype):
        return _numeric_kind(dtype.value_type)
    if dtype in (
        pa.string(),
        pa.large_string(),
        pa.string_view(),
        pa.null(),
    ) or pa.types.is_decimal(dtype):
        return "text"
    if pa.types.is_timestamp(dtype) or pa.types.is_date(dtype):
        return "time"
    return (
        "whole"
        if pa.types.is_integer(dtype)
        else "number" if pa.types.is_floating(dtype) else None
    )


def _places(
    file_schema: pa.Schema,
    wanted: Sequence[tuple[str, str]],
    required: Sequence[str],
    source: str,
) -> dict:
    """Validate the file schema and map each matching (name, type category) to its first column index."""
    names = [name.lower().replace(" ", "_") for name in file_schema.names]
    if missing := [name for name in required if name not in names]:
        raise ValueError(f"Missing columns: {', '.join(missing)} in {source}")
    indices = {}
    for name in {name for name, _ in wanted} & set(names):
        dtype = file_schema.field(names.index(name)).type
        if (name, _numeric_kind(dtype)) not in wanted:
            raise ValueError(f"Column {name} holds {dtype} in {source}")
        indices[name, _numeric_kind(dtype)] = names.index(name)
    return indices


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    wanted: Sequence[tuple[str, str]],
    required: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Decode (file name, bytes) rows into record batches.

    Each batch contains the file name and one column per (name, type category) pair in ``wanted``.
    """
    for batch in batches:
        for source, content in zip(*batch.columns, strict=True):
            try:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            except (pa.ArrowException, OSError) as error:
                raise ValueError(f"Not a readable Parquet file: {source}") from error
            indices = _places(
                parquet_file.schema_arrow, wanted, required, source.as_py()
            )
            for rows in parquet_file.iter_batches(ROWS_PER_BATCH, use_threads=False):
                columns = [
                    rows.column(indices[key]) if key in indices else pa.nulls(len(rows))
                    for key in wanted
                ]
                typed_columns = [
                    column.cast(FORMS[kind], safe=False)
                    for column, (_, kind) in zip(columns, wanted)
                ]
                yield pa.record_batch(
                    [pa.repeat(source, len(rows)), *typed_columns], schema
                )
