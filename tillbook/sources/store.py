"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder deletes the old data before the new data exists, so a failed job loses the
table and a reader can see a mix of two refreshes. Instead, Spark writes each result to a new folder, and
a small versioned manifest (the release file) then lists the folders that make up every table:

    out/daily_revenue/data-5f0c.../part-....parquet
    out/_releases/0000000007.json
"""

import copy
import json
import math
import threading
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from tillbook.sources.folders import Folder, OwnPath
from tillbook.sources.splits import get_rows_in_memory

# A long-running job deletes its own superseded files, but retains them for this many releases so
# that in-flight reads can finish.
RELEASES_KEPT = 20
# Folders above this size do not benefit from compaction.
LARGE_FOLDER_BYTES = 1024**3
FOLDERS_PER_COMPACTION = 32

# Streaming queries in the same application publish from separate threads.
_publish_lock = threading.Lock()


class Run(NamedTuple):
    """Idempotency key for an incremental write. Streaming queries use ``step`` for the batch number."""

    name: str
    step: int = 0


@dataclass(frozen=True)
class TableState:
    """Metadata for one table in a release.

    ``runs`` maps each run to its last applied step. ``built_from`` holds the input lineage, if the last
    writer recorded it. Files are sorted by ``sort_by`` to enable data skipping on lookups.
    """

    columns: str = ""
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    runs: dict[str, int] = field(default_factory=dict)
    built_from: dict[str, Any] = field(default_factory=dict)
    sort_by: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Draft:
    """A staged write that is not yet visible to readers. ``rows`` reads the new data back for validation."""

    table: str
    rows: DataFrame
    before: TableState
    after: TableState

    def made_from(self, inputs: Mapping[str, Any]) -> "Draft":
        """Return a copy that records ``inputs`` as the table's lineage."""
        return replace(self, after=replace(self.after, built_from=dict(inputs)))

    def keeping_runs(self, *extra_runs: Run) -> "Draft":
        """Return a copy that preserves the table's applied runs and adds ``extra_runs``.

        Use this when the resulting table still includes the data from the earlier runs.
        """
        return replace(
            self, after=replace(self.after, runs=self.before.runs | dict(extra_runs))
        )


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified a table since this job loaded its state."""


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _repartition_for_write(rows: DataFrame, state: TableState) -> DataFrame:
    """Repartition into a few large files, by sort key range if there is one. A row hash splits skewed keys."""
    if not state.sort_by:
        return rows.hint("rebalance", *state.partition_by)
    return rows.repartitionByRange(
        *state.partition_by, *state.sort_by, xxhash64(*rows.columns)
    )


class Store:
    """A snapshot of the tables under ``path``, as of this instance's creation or its last reload or publish."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._releases = Folder(spark, f"{self.path}/_releases")
        self._own_folders: dict[str, OwnPath] = {}
        self._retired: deque[list[OwnPath]] = deque()
        self.release_no, self._tables = self._latest_release()

    def exists(self) -> bool:
        """Return whether any job has started writing to this store."""
        return self._releases.exists()

    def reload(self) -> None:
        """Load the latest release to pick up changes published by other jobs."""
        self.release_no, self._tables = self._latest_release()

    def tables(self) -> list[str]:
        """Return the sorted names of the published tables."""
        return sorted(self._tables)

    def locations(self, table: str) -> list[str]:
        """Return the table's current Parquet folders, oldest first, or an empty list if it was never published."""
        return [f"{self.path}/{name}" for name in self._table(table).folders]

    def read(
        self, table: str, fallback_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame when ``fallback_schema`` is given, else raise."""
        if table in self._tables:
            return self._scan(
                StructType.fromDDL(self._table(table).columns), self.locations(table)
            )
        if fallback_schema is None:
            raise FileNotFoundError(
                f"No table {table} has been published in {self.path}"
            )
        return empty_table(self.spark, fallback_schema)

    def read_latest(self, table: str, appends: int) -> DataFrame:
        """Read the given number of most recent ``appends``, including any older rows compacted with them."""
        return self._scan(
            StructType.fromDDL(self._table(table).columns),
            self.locations(table)[-appends:],
        )

    def has_applied(self, table: str, run: Run) -> bool:
        """Return whether ``run`` has already been applied to the table."""
        return self._table(table).runs.get(run.name, -1) >= run.step

    def built_from(self, table: str) -> dict[str, Any]:
        """Return the input lineage from the table's last publish, or an empty dict if none was recorded."""
        return self._table(table).built_from

    def draft(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        append: bool = False,
        sort_by: Sequence[str] = (),
    ) -> Draft:
        """Stage an overwrite or append that takes effect when it is published.

        An overwrite clears the table's run history, unless it is itself published with a run.
        """
        base_state = (
            replace(self._table(table), built_from={}) if append else TableState()
        )
        return self._write(
            table,
            rows,
            replace(base_state, partition_by=list(partition_by), sort_by=list(sort_by)),
        )

    def as_after(self, drafts: Sequence[Draft]) -> "Store":
        """Return a view of the store with ``drafts`` applied, for deriving more drafts in the same commit."""
        view = copy.copy(self)
        view._tables = self._tables | {draft.table: draft.after for draft in drafts}
        return view

    def publish(self, *drafts: Draft, run: Run | None = None) -> None:
        """Atomically commit the drafts, if any, and record ``run`` for their tables."""
        if not drafts:
            return
        drafts = [draft.keeping_runs(run) if run else draft for draft in drafts]
        replaced = {
            name
            for draft in drafts
            for name in draft.before.folders
            if name not in draft.after.folders
        }
        release_file = None
        while release_file is None:
            # Retry if a job writing other tables claims the next release number first.
            with _publish_lock, suppress(FileExistsError):
                release_file = self._add_release(drafts)
        self._retire(
            [
                release_file,
                *[
                    self._own_folders.pop(name)
                    for name in replaced & self._own_folders.keys()
                ],
            ]
        )

    def write_snapshot(
        self, table: str, rows: DataFrame, run: Run | None = None
    ) -> DataFrame:
        """Overwrite one table and return a DataFrame that reads the written data."""
        draft = self.draft(table, rows)
        self.publish(draft, run=run)
        return draft.rows

    def create_if_absent(self, table: str, schema: StructType | str) -> None:
        """Publish an empty table if the table does not exist."""
        if table not in self._tables:
            self.write_snapshot(table, empty_table(self.spark, schema))

    def compact(
        self, table: str, fold: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the small folders left by appends into one, applying ``fold`` to their rows if given.

        The oldest folders are skipped while each is larger than all later ones combined, so the cost scales
        with the appended data rather than the table size. Without ``fold``, exceeding ``LARGE_FOLDER_BYTES``
        is also enough for a leading folder to be skipped.
        """
        state = self._table(table)
        locations = self.locations(table)
        sizes = [Folder(self.spark, path).size() for path in locations]
        start_index = 0
        size_threshold = math.inf if fold else LARGE_FOLDER_BYTES
        while start_index < len(sizes) and sizes[start_index] > min(
            sum(sizes[start_index + 1 :]), size_threshold
        ):
            start_index += 1
        if start_index < len(sizes):
            df = self._scan(StructType.fromDDL(state.columns), locations[start_index:])
            df = _repartition_for_write(fold(df) if fold else df, state)
            self.publish(
                self._write(
                    table, df, replace(state, folders=state.folders[:start_index])
                )
            )

    def compact_when_due(
        self, table: str, fold: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact every ``FOLDERS_PER_COMPACTION`` folders. Call after each append to limit the folder count."""
        if len(self._table(table).folders) % FOLDERS_PER_COMPACTION == 0:
            self.compact(table, fold)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or incomplete writes. They are safe to delete while no job is running."""
        orphaned = []
        for table in self.tables():
            folder = Folder(self.spark, f"{self.path}/{table}")
            orphaned += sorted(
                {f"{folder.path}/{name}" for name in folder.names()}
                - set(self.locations(table))
            )
        return orphaned

    def _table(self, table: str) -> TableState:
        return self._tables.get(table, TableState())

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        # This option lets one partitioned table span several root folders.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, table: str, rows: DataFrame, kept: TableState) -> Draft:
        old_state = self._table(table)
        schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)
        if kept.folders and schema_ddl != old_state.columns:
            raise ValueError(
                f"Rows added to {table} must have the table's columns and types"
            )
        self._releases.create()
        folder = self._root.new_subfolder(f"{table}/data")
        output_df = (
            rows.sortWithinPartitions(*kept.partition_by, *kept.sort_by)
            if kept.sort_by
            else rows
        )
        # Readers cannot split a row group, so cap each at the row count a downstream task can hold in memory.
        writer = output_df.write.option(
            "parquet.block.row.count.limit", get_rows_in_memory(self.spark)
        )
        writer.partitionBy(*kept.partition_by).parquet(folder.path)
        self._own_folders[folder.name] = folder
        new_state = replace(
            kept, columns=schema_ddl, folders=[*kept.folders, folder.name]
        )
        return Draft(
            table, self._scan(rows.schema, [folder.path]), old_state, new_state
        )

    def _latest_release(self) -> tuple[int, dict[str, TableState]]:
        names = self._releases.names()
        if not names:
            return 0, {}
        tables = json.loads(self._releases.read_text(names[-1]))
        return int(names[-1].removesuffix(".json")), {
            name: TableState(**entry) for name, entry in tables.items()
        }

    def _add_release(self, drafts: Sequence[Draft]) -> OwnPath:
        version, tables = self._latest_release()
        for draft in drafts:
            if tables.get(draft.table, TableState()) != draft.before:
                raise ConcurrentWriteError(
                    f"Another job changed {draft.table} in {self.path}; run again"
                )
            tables[draft.table] = draft.after
        release_file = self._releases.add_text(
            f"{version + 1:010d}.json", json.dumps(tables, default=asdict, indent=1)
        )
        self.release_no, self._tables = version + 1, tables
        return release_file

    def _retire(self, paths: list[OwnPath]) -> None:
        self._retired.append(paths)
        if len(self._retired) > RELEASES_KEPT:
            for path in self._retired.popleft():
                path.remove()
