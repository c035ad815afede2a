"""Group the files of a Parquet table by schema, which can vary from file to file."""

import re
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.sources.folders import Folder

# Files written by the same Spark job share a write ID in their names and have the same schema.
WRITE_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")
MAX_CONCURRENT_FOOTER_READS = 16
# A Parquet file ends with the footer length followed by these magic bytes.
PARQUET_MAGIC = b"PAR1"
# Types that Arrow and Spark read identically.
PLAIN_TYPES = {
    pa.string(),
    pa.large_string(),
    pa.binary(),
    pa.int32(),
    pa.int64(),
    pa.float64(),
    pa.date32(),
}
PLAIN_TYPES |= {pa.timestamp("us"), pa.timestamp("ms")}


class FileGroup(NamedTuple):
    """Files that share a schema.

    ``columns`` is the schema, or None if the footer is unreadable. ``paths`` matches only these files.
    """

    columns: pa.Schema | None
    files: list[str]
    paths: list[str]
    base: str | None

    def has_repeated_names(self) -> bool:
        """Return whether the schema has duplicate column names (ignoring case), which Spark's reader rejects."""
        return self.columns is not None and len(
            {name.lower() for name in self.columns.names}
        ) < len(self.columns)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.option("basePath", self.base) if self.base else spark.read

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the files with their stored schema."""
        reader = self._reader(spark)
        if self.columns is not None and set(self.columns.types) <= PLAIN_TYPES:
            reader = reader.schema(
                from_arrow_schema(self.columns, prefer_timestamp_ntz=True)
            )
        return reader.parquet(*self.paths)

    def contents(self, spark: SparkSession) -> DataFrame:
        """Read the files as binary content, one row per file."""
        return self._reader(spark).load(self.paths, "binaryFile")


def _read_footer_schema(spark: SparkSession, file_path: str) -> pa.Schema | None:
    parent, name = file_path.rsplit("/", 1)
    folder = Folder(spark, parent)
    tail = folder.read_end(name, 8)
    if not tail.endswith(PARQUET_MAGIC):
        return None
    try:
        return pq.read_schema(
            pa.BufferReader(
                PARQUET_MAGIC
                + folder.read_end(name, int.from_bytes(tail[:4], "little") + 8)
            )
        )
    except (pa.ArrowException, OSError):
        return None


def group_files_by_schema(
    spark: SparkSession, file_paths: Iterable[str]
) -> list[FileGroup]:
    """Group files by schema, reading only one footer per write job."""
    files_by_write_id = defaultdict(list)
    for file_path in sorted(file_paths):
        write_id_match = WRITE_ID_PATTERN.search(file_path)
        files_by_write_id[write_id_match[1] if write_id_match else file_path].append(
            file_path
        )
    with ThreadPoolExecutor(MAX_CONCURRENT_FOOTER_READS) as pool:
        schemas = list(
            pool.map(
                lambda files: _read_footer_schema(spark, files[0]),
                files_by_write_id.values(),
            )
        )
    files_by_schema = defaultdict(list)
    for schema, files in zip(schemas, files_by_write_id.values(), strict=True):
        files_by_schema[
            schema and tuple(zip(schema.names, schema.types, strict=True))
        ] += files
    return [
        FileGroup(
            fields and pa.schema(fields),
            files,
            [re.sub(r"[][{}*?\\]", r"\\\g<0>", f) for f in files],
            None,
        )
        for fields, files in files_by_schema.items()
    ]


def list_file_groups(spark: SparkSession, path: str) -> list[FileGroup]:
    """List the Parquet files at ``path``, grouped by schema."""
    groups = group_files_by_schema(
        spark, map(unquote, spark.read.schema("_unread int").parquet(path).inputFiles())
    )
    if len(groups) <= 1:
        return [
            (
                groups[0]._replace(paths=[path])
                if groups
                else FileGroup(None, [], [path], None)
            )
        ]
    base_path = path if Folder(spark, path).exists() else None
    return [group._replace(base=base_path) for group in groups]
