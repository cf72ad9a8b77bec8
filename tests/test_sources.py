"""Tests for source readers, schema validation and table storage."""

import re
from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthscope import Market, Settings, open_sources
from hearthscope.sources import queries
from hearthscope.sources.filesystem import FileSystem
from hearthscope.sources.layout import prepare_delivery_folders, write_deliveries
from hearthscope.sources.readers import FolderSources
from hearthscope.sources.schemas import (
    AFFLUENCE,
    AGES,
    APPS,
    HOUSEHOLDS,
    TELCO,
    SchemaError,
    check_schema,
)
from hearthscope.sources.stored import MergedTable, StoredTable
from hearthscope.sources.workspace import get_app_checkpoint_dir
from hearthscope.streaming.queries import stream_latest_affluence
from hearthscope.streaming.runner import make_last_write_wins_merge
from tests.comparing import assert_rows_equal
from tests.tables import age, deliver, affluence_row, make_df, household, write_rows


def test_write_deliveries_round_trips_and_rejects_overwrite(
    spark, messy_data, tmp_path
):
    source = replace(HOUSEHOLDS, folder_suffix="_feed")
    source_df = open_sources(spark, messy_data).read(source)
    write_deliveries(source_df, source, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path / "households/MY/202107_feed")).columns
        == source.file_schema.names
    )
    assert_rows_equal(open_sources(spark, tmp_path).read(source), source_df.collect())
    with pytest.raises(FileExistsError):
        write_deliveries(source_df, source, str(tmp_path))


def test_reads_only_selected_partitions(spark, tmp_path):
    deliver(tmp_path, ages=[age("a", "50+"), age("b", "18-24", run_date="2021-09-20")])
    for excluded_partition in ("MY/2021-10-04", "ID/2021-09-06"):
        (tmp_path / "ages" / excluded_partition).mkdir(parents=True)
        # Deliberately invalid Parquet, so the test fails if this partition is read.
        (tmp_path / "ages" / excluded_partition / "part.parquet").write_text(
            "not Parquet"
        )
    expected = [("a", "50+", 1, "2021-09-06"), ("b", "18-24", 1, "2021-09-20")]
    assert_rows_equal(queries.load_age_bands(spark, str(tmp_path)), expected)


def test_month_is_parsed_from_partition_path_at_any_depth(spark, tmp_path):
    feed_dir = tmp_path / "199901" / "MY" / "200001" / "wealth"
    write_rows(
        feed_dir / "MY/monthly/202104_v2/part.parquet",
        AFFLUENCE.file_schema,
        [affluence_row("a", 1)],
    )
    write_rows(
        feed_dir / "MY/monthly/202105/209912/deep/part.parquet",
        AFFLUENCE.file_schema,
        [affluence_row("b", 2)],
    )
    sources = FolderSources(
        spark, str(tmp_path), {"affluence": f"{feed_dir}/{{country}}/monthly"}
    )
    result_df = sources.read(AFFLUENCE).select("ifa", "country", "data_month")
    assert_rows_equal(result_df, [("a", "MY", "202104"), ("b", "MY", "202105")])


def test_snapshot_and_band_column_are_configurable(spark, tmp_path):
    root = deliver(
        tmp_path,
        households=[
            household("early", ["a"], snapshot_month="202107"),
            household("late", ["a"]),
        ],
        ages=[age("a", "50+", label="18-24")],
    )
    market = Market.open(spark, root, Settings(snapshot="202107", band_column="label"))
    assert_rows_equal(
        market.segments.select("household_id", "segment"), [("early", "singles")]
    )


def test_preview_returns_five_raw_rows_with_all_columns(spark, tmp_path):
    preview_df = queries.preview_age_bands(
        spark, deliver(tmp_path, ages=[age(None, "50 +", label="undisclosed")] * 9)
    )
    assert preview_df.columns == AGES.schema.names
    assert_rows_equal(
        preview_df.select("ifa", "prediction", "label"),
        [(None, "50 +", "undisclosed")] * 5,
    )


def test_prepare_delivery_folders_prunes_unused_columns(spark, messy_data):
    sources = prepare_delivery_folders(spark, messy_data, Settings(), APPS, TELCO)
    apps_df, telco_df = (
        spark.read.parquet(f"{sources.root}/{name}") for name in ("apps", "telco")
    )
    assert apps_df.columns == [
        "ifa",
        "app_l1_name",
        "brq_count",
        "country",
        "data_month",
    ]
    assert not re.search(
        "device_model|mcc|days_seen|loaded_at", telco_df.schema.simpleString()
    )
    assert (
        list(sources.fingerprints(TELCO))
        == sources.deliveries(TELCO)
        == [("MY", "202104"), ("MY", "202105")]
    )


def test_empty_partition_fails_batch_read_but_not_stream(spark, tmp_path):
    deliver(tmp_path, affluence=[affluence_row("a", 1)])
    (tmp_path / "affluence/MY/202105/_temporary").mkdir(parents=True)
    with pytest.raises(
        FileNotFoundError, match="no file has arrived yet in .*affluence/MY/202105"
    ):
        open_sources(spark, tmp_path).read(AFFLUENCE)
    assert_rows_equal(
        stream_latest_affluence(spark, str(tmp_path)).select("ifa"), [("a",)]
    )


def test_missing_month_raises_file_not_found(spark, tmp_path):
    sources = open_sources(spark, deliver(tmp_path, affluence=[affluence_row("a", 1)]))
    with pytest.raises(FileNotFoundError, match="affluence/MY/202105"):
        sources.read(AFFLUENCE, "MY", ["202104", "202105"])


def test_schema_drift_error_reports_partition_and_all_mismatches(spark, tmp_path):
    deliver(tmp_path, affluence=[affluence_row("a", 1)])
    drifted_schema = StructType.fromDDL(
        "ifa string, final_score string, final_affluence string"
    )
    write_rows(
        tmp_path / "affluence/MY/202105/part.parquet", drifted_schema, [{"ifa": "a"}]
    )
    with pytest.raises(
        SchemaError,
        match="202105 .* final_score is string, not double; state_only is missing",
    ):
        open_sources(spark, tmp_path).read(AFFLUENCE)


def test_nested_schema_allows_extra_fields_and_rejects_missing_fields(spark):
    def check_network_schema(fields_ddl: str) -> None:
        actual_schema = StructType(
            [field for field in TELCO.file_schema if field.name != "status_quintuples"]
        )
        actual_schema.add(
            StructType.fromDDL(f"status_quintuples array<struct<{fields_ddl}>>")[0]
        )
        check_schema(actual_schema, TELCO.file_schema, "telco", TELCO.optional)

    check_network_schema(
        "tower: int, carrier: string, carrier_con_type: string, connection_brq: double"
    )
    with pytest.raises(
        SchemaError, match="status_quintuples.connection_brq is missing"
    ):
        check_network_schema("carrier: string, carrier_con_type: string")


def test_only_configured_band_column_is_required(spark, tmp_path):
    label_only_schema = StructType([AGES.file_schema["ifa"], AGES.file_schema["label"]])
    write_rows(
        tmp_path / "ages/MY/2021-09-06/part.parquet",
        label_only_schema,
        [{"ifa": "a", "label": "50+"}],
    )
    assert (
        Market.open(spark, str(tmp_path), Settings(band_column="label")).bands.count()
        == 1
    )
    with pytest.raises(SchemaError, match="prediction"):
        queries.load_age_bands(spark, str(tmp_path))


def test_interrupted_write_preserves_existing_table(
    spark, tmp_path, stopped_before_commit
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with stopped_before_commit("_commits"):
        table.replace(spark.range(10, 13))
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.replace(spark.range(10, 13), count_rows=True).note == {"n_rows": 3}
    assert_rows_equal(spark.read.parquet(table.path), [(10,), (11,), (12,)])
    recursive_reader = spark.read.option("recursiveFileLookup", True).option(
        "pathGlobFilter", "*.parquet"
    )
    assert recursive_reader.parquet(*table.unused_folders()).count() == 2 + 3


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append"])
def test_write_is_atomic_when_interrupted_between_file_moves(
    spark, tmp_path, monkeypatch, write
):
    old_rows = [("01", 1), ("02", 2), ("03", 3)]
    new_rows = [("02", 20), ("03", 30)]
    committed_rows = {
        "replace": new_rows,
        "replace_partitions": old_rows[:1] + new_rows,
        "append": old_rows + new_rows,
    }[write]
    partition_args = [[["02"], ["03"]]] if write == "replace_partitions" else []
    original_move = FileSystem.move
    for n_moves in range(8):
        table = StoredTable(spark, str(tmp_path / str(n_moves)), partition_by=["month"])
        table.replace(make_df(spark, "month string, n int", old_rows))
        remaining_moves = iter(range(n_moves))

        def move_or_interrupt(fs, origin, target):
            if next(remaining_moves, None) is None:
                raise InterruptedError
            original_move(fs, origin, target)

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(FileSystem, "move", move_or_interrupt)
            getattr(table, write)(
                make_df(spark, "month string, n int", new_rows), *partition_args
            )
        assert_rows_equal(table.read(), committed_rows if n_moves else old_rows)
        table.publish()
        published_df = spark.read.schema("n int, month string").parquet(table.path)
        assert_rows_equal(
            published_df.select("month", "n"), committed_rows if n_moves else old_rows
        )


def test_replace_overwrites_plain_parquet_and_preserves_unrelated_paths(
    spark, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "table"))
    (tmp_path / "table/notes").mkdir()
    StoredTable(spark, str(tmp_path / "table")).replace(spark.range(7, 8))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "table")), [(7,)])
    assert (tmp_path / "table/notes").exists()


def test_replace_partitions_overwrites_only_listed_partitions_and_preserves_types(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), partition_by=["month"])
    months = [["01"], ["02"], ["03"]]
    table.replace_partitions(
        make_df(spark, "month string, n int", [("01", 1), ("02", 2), ("03", 3)]), months
    )
    table.replace_partitions(
        make_df(spark, "month string, n int", [("02", 20)]), months[1:]
    )
    assert_rows_equal(table.read(), [("01", 1), ("02", 20)])


def test_compaction_bounds_file_count_without_rewriting_other_buckets(spark, tmp_path):
    table = MergedTable(
        spark,
        str(tmp_path),
        make_last_write_wins_merge(["id"]),
        ["id"],
        n_buckets=4,
        compact_after=2,
    )
    table.upsert(spark.range(40).withColumn("change", F.lit(0)))
    initial_files = set(table.read().inputFiles())
    for version in range(1, 8):
        table.upsert(
            spark.range(1).withColumn("change", F.lit(version)), {"last": version}
        )
        assert len(table.read().inputFiles()) <= 5 and table.note()["last"] == version
    assert len(initial_files & set(table.read().inputFiles())) == 3
    assert len(list(tmp_path.glob("_commits/[0-9]*"))) == 1
    assert_rows_equal(table.read(), [(0, 7), *((key, 0) for key in range(1, 40))])

    reopened_table = MergedTable(
        spark, str(tmp_path), make_last_write_wins_merge(["id"]), ["id"], n_buckets=99
    )
    assert_rows_equal(reopened_table.read_for(spark.range(2)), [(0, 7), (1, 0)])


def test_app_checkpoint_dir_is_under_configured_dir(spark):
    assert Path(get_app_checkpoint_dir(spark).removeprefix("file:")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(mock_spark)
