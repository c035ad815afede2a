"""Tests that jobs do not depend on executor-local state."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.support import assert_same_rows, rows
from tillbook.plans import customers, products
from tillbook.sources.scratch import SHARED_FOLDER_CONF_KEY, scratch_folder


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query", [customers.segment_history, products.product_centrality]
)
def test_recovers_from_executor_loss_after_each_checkpoint_and_write(
    spark, awkward_data, monkeypatch, query
):
    expected = rows(query(spark, str(awkward_data)))
    executor_losses = []

    def with_executor_loss(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            simulate_executor_loss(spark)
            executor_losses.append(method)
            return result

        return wrapper

    for cls, method_name in [
        (type(spark.range(0)), "checkpoint"),
        (DataFrameWriter, "parquet"),
    ]:
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )
    assert_same_rows(query(spark, str(awkward_data)), expected)
    assert len(executor_losses) > 5


def test_scratch_folder_raises_on_cluster_without_shared_folder():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF_KEY):
        scratch_folder(SimpleNamespace(sparkContext=stub_context, conf={}), "trial")
