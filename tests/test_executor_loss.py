"""Test that jobs return the same rows when an executor is lost between steps."""

import pytest
from pyspark.sql import SparkSession

from hearthscope import Market
from hearthscope.catalog import discover_queries
from hearthscope.reports.pack import REPORTS, prepared
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached partitions, as Spark does when its only executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", ["broadband_prospects", "duplicate_households"])
def test_executor_loss_after_each_checkpoint_preserves_results(
    spark, messy_data, configure, monkeypatch, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    losses = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert_matches_sql(discover_queries()[name](spark, messy_data), messy_data, name)
    assert len(losses) >= 2


def test_reports_recompute_lost_partitions_of_shared_tables(spark, messy_data):
    with prepared(Market.open(spark, messy_data)) as market:
        simulate_executor_loss(spark)
        assert_matches_sql(
            REPORTS["top_app_categories"](market), messy_data, "top_app_categories"
        )
