"""Intermediate results, kept in the shared ``spark.checkpoint.dir`` so they outlive any executor."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillbook.sources.folders import Folder, OwnPath

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], Folder] = {}


def _create_app_subfolder(spark: SparkSession, parent: str) -> Folder:
    app_folder = Folder(spark, parent).new_subfolder("tillbook")
    app_folder.remove_at_exit()
    return Folder(spark, app_folder.path)


def _resolve_shared_folder(spark: SparkSession) -> str:
    """Resolve the checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = _create_app_subfolder(spark, tempfile.gettempdir()).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> OwnPath:
    """Return a new scratch path on shared storage that is deleted when the Spark application ends."""
    checkpoint_dir = _resolve_shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        _application_folders[key] = _create_app_subfolder(spark, checkpoint_dir)
    return _application_folders[key].new_subfolder(purpose)


def _observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        df.observe(
            observation, *[column.alias(name) for name, column in metrics.items()]
        ),
        observation,
    )


def _write_and_reload(df: DataFrame, folder: OwnPath) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing it in a plan that reads it several times."""
    _resolve_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect the named aggregate metrics in the same pass."""
    df, observation = _observe_metrics(df, metrics)
    return materialize(df), observation.get


def spill(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back.

    Prefer this to ``materialize`` for line-level tables: Parquet is smaller and supports column pruning.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose))


@contextmanager
def spilled(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``spill``, but delete the files on exit so they do not accumulate in a long-running job."""
    folder = scratch_folder(df.sparkSession, purpose)
    try:
        yield _write_and_reload(df, folder)
    finally:
        folder.remove()


class IterationState:
    """The state table that an iterative job persists between iterations.

    It is written as Parquet because a checkpoint inherits its plan's size estimate, which joins square
    on every iteration, whereas a file scan uses the actual size. Only the last two iterations stay on disk.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folders: list[OwnPath] = []

    def save(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next iteration's state and return it with the named aggregate metrics."""
        df, observation = _observe_metrics(df, metrics)
        self._folders.append(scratch_folder(df.sparkSession, self._purpose))
        saved_df = _write_and_reload(df, self._folders[-1])
        if len(self._folders) > 2:
            self._folders.pop(0).remove()
        return saved_df, observation.get
