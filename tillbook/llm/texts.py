"""Process a partition's texts with NumPy and Arrow in batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough for the arrays derived from a batch to fit in the CPU cache.
BATCH_BYTES = 1024 * 1024
ROW_OVERHEAD_BYTES = 32
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def byte_set(members: Iterable[int]) -> bytes:
    """Build a 256-entry byte membership lookup table for ``TextBatch.mask``."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_SPACE = byte_set(set(range(256)) - set(b" \t\n\v\f\r"))
ALPHANUMERIC = byte_set(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)
CONTINUATION = byte_set(range(0x80, 0xC0))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class WordBatch(NamedTuple):
    """The words of a batch, in order. The words of text ``i`` are the slice ``firsts[i]:firsts[i + 1]``."""

    strings: pa.Array
    starts: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.firsts)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())


class TextBatch:
    """A batch of texts stored in a single UTF-8 buffer, ``raw``, with a newline before and after each text."""

    def __init__(self, strings: pa.Array):
        self.strings = strings
        self.each: list[bytes] = strings.cast(pa.large_binary()).to_pylist()
        self.raw = b"\n".join([b"", *self.each, b""])
        self.bytes = np.frombuffer(self.raw, np.uint8)
        self.bounds = lengths_to_offsets([len(text) + 1 for text in self.each]) + 1
        self.starts, self.ends = self.bounds[:-1], self.bounds[1:] - 1

    def __len__(self) -> int:
        return len(self.each)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer bytes that belong to a ``byte_set``."""
        return np.frombuffer(self.raw.translate(lookup_table), np.bool_)

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains or ends at each buffer offset."""
        return np.searchsorted(self.starts, offsets, "right") - 1

    def code_points_before(self, offsets: np.ndarray) -> np.ndarray:
        """Convert buffer byte offsets to code point offsets within their texts."""
        starts = self.starts[self.row_at(offsets)]
        continuations = np.flatnonzero(self.mask(CONTINUATION))
        return (
            offsets
            - starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, starts)
            )
        )

    def between(self, offsets: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the strings between consecutive ``offsets``, which must be ascending."""
        if not len(offsets):
            return pa.array([], pa.large_string())
        return pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.raw)
        )

    def words(self, word_mask: np.ndarray) -> WordBatch:
        """Extract words as maximal runs of bytes selected by ``word_mask``, which must exclude newlines."""
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2].copy()
        strings = self.between(boundaries).take(np.arange(0, len(boundaries), 2))
        return WordBatch(strings, starts, np.searchsorted(starts, self.bounds))

    def plain_words(self) -> WordBatch:
        """Extract alphanumeric words, excluding surrounding Unicode quotes, dashes and spaces."""
        word_mask = self.mask(ALPHANUMERIC).copy()
        # In UTF-8, Latin-1 symbols have lead byte C2; general punctuation and symbols have lead byte E2.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            word_mask[
                np.flatnonzero(self.bytes == lead_byte)[:, None] + np.arange(width)
            ] = False
        return self.words(word_mask)


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. Sorts by id (nulls last), then text hash."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and inner join on the first column of ``keys_df``, adding its other columns.

    Join keys are serialized to JSON. Joining on structs with different field nullability would shuffle the texts twice.
    """
    join_key, (key_column, *extra_columns) = (
        unique_column_name(docs, "row_key"),
        keys_df.columns,
    )
    deduplicated = docs.withColumn(join_key, to_json(key)).dropDuplicates([join_key])
    return deduplicated.join(
        keys_df.select(to_json(key_column).alias(join_key), *extra_columns), join_key
    ).drop(join_key)


def _limit_arrow_batch_size(docs: DataFrame) -> None:
    """Cap the Arrow batch size if unset. Spark defaults to 64 MB, and each task holds several copies off-heap."""
    if docs.sparkSession.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(ARROW_BATCH_BYTES_SETTING, 2 * BATCH_BYTES)


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple]:
    """Rebatch rows, flushing each batch once it reaches ``batch_bytes``. The first column must be the text."""

    def combine_chunks(chunks: list[pa.RecordBatch]) -> tuple:
        strings, *extra_columns = pa.concat_batches(chunks).columns
        return TextBatch(strings), *extra_columns

    pending, remaining_bytes = [], batch_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch.column(0)).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                yield combine_chunks(pending)
                pending, remaining_bytes = [], batch_bytes
    if pending:
        yield combine_chunks(pending)


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema`` from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable,
    schema: str,
    text_column: str,
    *extra_columns: Column | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn(texts, *extra_columns)`` to each batch. It must return columns matching ``schema``."""
    _limit_arrow_batch_size(docs)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for args in _rebatch_by_size(batches, batch_bytes):
            yield to_record_batch(batch_fn(*args), arrow_schema)

    inputs = docs.select(sanitize_text(text_column), *extra_columns)
    return inputs.toDF(
        *[f"input_{i}" for i in range(len(extra_columns) + 1)]
    ).mapInArrow(process_partition, schema)


def with_text_metrics(
    docs: DataFrame,
    batch_fn: Callable,
    schema: str,
    text_column: str,
    *extra_columns: Column | str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``batch_fn(texts, *extra_columns)`` with one value per text.

    Requires no shuffle, and columns not passed to ``batch_fn`` stay in the JVM.
    """
    _limit_arrow_batch_size(docs)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for args in _rebatch_by_size(
            map(pa.RecordBatch.from_struct_array, batches), BATCH_BYTES
        ):
            yield to_record_batch(batch_fn(*args), arrow_schema).to_struct_array()

    metrics_column = unique_column_name(docs, "figures")
    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    metrics_df = docs.withColumn(
        metrics_column,
        compute_metrics.asNondeterministic()(
            struct(sanitize_text(text_column), *extra_columns)
        ),
    )
    return metrics_df.withColumns(
        {field: col(metrics_column)[field] for field in spark_schema.names}
    ).drop(metrics_column)
