"""Tests that corpus jobs return the same rows after executor loss or task retries."""

import pytest
from pyspark.sql import DataFrameWriter

from hearthscope.llm import queries
from hearthscope.llm.taskfiles import whole_file
from tests.llm.corpora import collect_sorted
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.training_shards,
        queries.near_duplicates,
        queries.exact_duplicates,
        queries.packed_documents,
    ],
)
def test_executor_loss_after_each_write_does_not_change_results(
    spark, sample_data, monkeypatch, query
):
    data_dir = str(sample_data / "sf0.001")
    original_write = DataFrameWriter.parquet
    expected = collect_sorted(query(spark, data_dir))

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result_df = query(spark, data_dir)
    simulate_executor_loss(spark)
    assert collect_sorted(result_df) == expected


def test_failed_task_commits_nothing_and_retry_overwrites_file(tmp_path):
    target = tmp_path / "shard.bin"
    with pytest.raises(InterruptedError), whole_file(f"file:{target}") as file:
        file.write(b"half")
        raise InterruptedError
    assert not target.exists()
    for content in (b"first attempt", b"second"):
        with whole_file(f"file:{target}") as file:
            file.write(content)
    assert [file.read_bytes() for file in tmp_path.glob("[!_]*")] == [b"second"]
