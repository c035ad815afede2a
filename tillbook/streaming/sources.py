"""File-based streaming sources."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillbook.schemas import ARRIVING_LINES_SCHEMA, RAW_LINES_SCHEMA, with_string_ids
from tillbook.sources.folders import Folder
from tillbook.sources.parquet_files import list_file_groups
from tillbook.sources.scratch import scratch_folder
from tillbook.sources.tables import (
    decode_files,
    optional_scan,
    read_arrived_files,
    conform_to_schema,
)
from tillbook.sources.workbooks import XLSX_GLOB, as_workbook_files

BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
REPLAY_BATCHES = 3
MIN_ROWS_PER_TASK = 20_000
# By default Spark ignores files modified more than a week before the latest file it has seen.
MAX_FILE_AGE = "36500d"


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _build_recursive_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataStreamReader:
    # A stream may be started before the first file has arrived.
    Folder(spark, folder).create()
    # Without recursive lookup, a filename with brackets makes Spark read the other files in its micro-batch twice.
    return _reader(spark, files_per_batch).option("recursiveFileLookup", True)


def live_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw live lines from Parquet files in a landing folder, with customer ids as strings.

    Each file is read in full with its own schema, as in a batch job. A file missing a raw column fails the query
    with an error naming the file, and nothing from that micro-batch is written; fix the file in place and restart.
    """
    files_df = (
        _build_recursive_reader(spark, folder, files_per_batch)
        .schema(BINARY_FILES_SCHEMA)
        .load(str(folder), "binaryFile")
    )
    return decode_files(
        files_df, with_string_ids(ARRIVING_LINES_SCHEMA), RAW_LINES_SCHEMA.names
    )


def live_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream only the ``path`` of each ``live_stream`` input file, for jobs that use ``read_batch_lines``.

    This lets Spark's native reader split a file of any size across tasks.
    """
    return (
        _build_recursive_reader(spark, folder, files_per_batch)
        .schema(BINARY_FILES_SCHEMA)
        .load(str(folder), "binaryFile")
        .select("path")
    )


def read_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Read the raw lines for a ``live_files`` micro-batch. A batch that already holds lines is returned unchanged."""
    if batch_df.columns != ["path"]:
        return batch_df
    return read_arrived_files(
        batch_df.sparkSession, [row.path for row in batch_df.collect()]
    )


def workbook_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream XLSX files from a landing folder. Move files in atomically, as each is read only once."""
    reader = _build_recursive_reader(spark, folder, files_per_batch).schema(
        BINARY_FILES_SCHEMA
    )
    return as_workbook_files(
        reader.load(str(folder), "binaryFile", pathGlobFilter=XLSX_GLOB)
    )


def _write_replay_files(archive_df: DataFrame, num_batches: int) -> str:
    """Copy a table to a scratch folder, with one file per micro-batch, split further across cores if it is large."""
    spark = archive_df.sparkSession
    rows_per_batch = math.ceil(archive_df.count() / num_batches)
    rows_per_file = max(
        rows_per_batch // spark.sparkContext.defaultParallelism,
        min(rows_per_batch, MIN_ROWS_PER_TASK),
    )
    path = scratch_folder(spark, "replay").path
    archive_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return path


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an archived Parquet table as a stream of several micro-batches, to rebuild a job's tables.

    Micro-batches consume whole files with a common schema, so an archive with too few files, mixed schemas
    or duplicate names is first rewritten to a scratch folder.
    """
    archive_df = optional_scan(spark, path, schema, required)
    file_groups = (
        list_file_groups(spark, path)
        if len(archive_df.inputFiles()) >= num_batches
        else []
    )
    if len(file_groups) != 1 or file_groups[0].has_repeated_names():
        path = _write_replay_files(archive_df, num_batches)
    source_df = spark.read.parquet(path)
    reader = _reader(spark, math.ceil(len(source_df.inputFiles()) / num_batches))
    return conform_to_schema(
        reader.schema(source_df.schema).parquet(path), schema, required
    )
