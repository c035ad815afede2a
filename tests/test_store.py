"""Tests that multi-table commits are atomic and that a run only deletes data it wrote."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, rows, count_scanned_rows
from tillbook.operators.joins import filter_by_matching_keys
from tillbook.sources import store as store_module
from tillbook.sources.scratch import SHARED_FOLDER_CONF_KEY, materialize, scratch_folder
from tillbook.sources.store import ConcurrentWriteError, Run, Store


def reopen_store(store: Store) -> Store:
    return Store(store.spark, store.path)


def test_staged_writes_are_published_atomically(spark, store):
    staged_writes = [store.draft(table, spark.range(3)) for table in ("left", "right")]
    assert reopen_store(store).tables() == []
    store.publish(*staged_writes)
    assert reopen_store(store).tables() == ["left", "right"]


def test_reader_sees_same_snapshot_until_reload(spark, store):
    store.write_snapshot("numbers", spark.range(3))
    reader = reopen_store(store)
    store.write_snapshot("numbers", spark.range(5))
    assert reader.read("numbers").count() == 3
    reader.reload()
    assert reader.read("numbers").count() == 5


def test_reading_missing_table_raises_without_fallback_schema(spark, store):
    assert store.read("numbers", spark.range(1).schema).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def test_concurrent_writes_conflict_only_on_same_table(spark, store):
    other_writer = reopen_store(store)
    store.write_snapshot("mine", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        other_writer.write_snapshot("mine", spark.range(2))
    other_writer.write_snapshot("theirs", spark.range(2))
    assert {
        table: reopen_store(store).read(table).count()
        for table in other_writer.tables()
    } == {"mine": 1, "theirs": 2}


def test_concurrent_commits_preserve_all_tables(spark, store):
    def write_table(index: int) -> None:
        reopen_store(store).write_snapshot(f"table_{index}", spark.range(1))

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write_table, range(6)))
    assert len(reopen_store(store).tables()) == 6


def test_append_rejects_schema_mismatch(spark, store):
    store.write_snapshot("numbers", spark.range(1))
    with pytest.raises(ValueError, match="columns and types"):
        store.publish(store.draft("numbers", spark.range(1).toDF("other"), append=True))


def test_applied_runs_are_tracked_per_table(spark, store):
    store.write_snapshot("numbers", spark.range(1), Run("monday", 3))
    assert [
        reopen_store(store).has_applied("numbers", Run("monday", step))
        for step in (2, 3, 4)
    ] == [True, True, False]
    assert not store.has_applied("numbers", Run("tuesday"))
    assert not store.has_applied("others", Run("monday"))


def test_overwrite_clears_applied_runs_but_compaction_does_not(spark, store):
    store.publish(
        store.draft("numbers", spark.range(1), append=True), run=Run("monday")
    )
    store.publish(store.draft("numbers", spark.range(1), append=True))
    store.compact("numbers")
    assert store.has_applied("numbers", Run("monday"))
    store.write_snapshot("numbers", spark.range(5))
    assert not store.has_applied("numbers", Run("monday"))


def test_key_lookup_skips_data_between_distant_keys(spark, store):
    for offset in range(4):
        batch_df = spark.range(offset, 400_000, 4, 1).select(
            (col("id") / 100).cast("long").alias("key"), "id"
        )
        store.publish(store.draft("numbers", batch_df, append=True, sort_by=["key"]))
    store.compact("numbers")
    matched_df = filter_by_matching_keys(
        store.read("numbers"),
        spark.createDataFrame([(3,), (3_990,), (None,)], "key long"),
        "key",
    )
    assert matched_df.count() == 200 and count_scanned_rows(matched_df) <= 40_000


def test_writer_deletes_only_folders_it_wrote_and_replaced(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "RELEASES_KEPT", 1)
    store.write_snapshot("numbers", spark.range(1))
    folders, second_writer = store.locations("numbers"), reopen_store(store)
    for size in (2, 3, 4):
        second_writer.write_snapshot("numbers", spark.range(size))
        folders += second_writer.locations("numbers")
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]
    assert second_writer.unused_folders() == sorted([folders[0], folders[2]])


def test_compaction_merges_small_appends_and_skips_large_folder(spark, store):
    def make_numbers_df(start, end):
        return spark.range(start, end, numPartitions=1).withColumn(
            "parity", (col("id") % 2).cast("int")
        )

    for start, end in [(10, 20_000), (0, 3), (3, 6), (6, 6), (6, 10)]:
        store.publish(
            store.draft("numbers", make_numbers_df(start, end), ["parity"], append=True)
        )
    large_folder = store.locations("numbers")[0]
    store.compact("numbers")
    assert (
        len(store.locations("numbers")) == 2
        and store.locations("numbers")[0] == large_folder
    )
    assert_same_rows(reopen_store(store).read("numbers"), make_numbers_df(0, 20_000))


def test_intermediate_results_are_written_to_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_CONF_KEY)
    existing_checkpoints = set(Path(shared_folder).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(2))
    assert set(Path(shared_folder).glob("*/rdd-*")) - existing_checkpoints and rows(
        materialized_df
    ) == [(0,), (1,)]
    assert scratch_folder(spark, "trial").path.startswith(shared_folder)
