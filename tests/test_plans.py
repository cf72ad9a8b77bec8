"""Tests for physical plan properties whose effects are only visible at scale."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthscope import Market
from hearthscope.carriers.queries import project_carrier_shares
from hearthscope.operators.joins import skew_join
from hearthscope.quality.queries import source_quality_report
from hearthscope.reports.pack import REPORTS, prepared
from hearthscope.segments.assignment import segment_households
from tests.comparing import assert_matches_sql

# Make Spark plan a few thousand rows as it would a large input.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Yield the physical plan's nodes, excluding the subplans that populate cached relations."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node = node.executedPlan() if node.nodeName() == "AdaptiveSparkPlan" else node
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        yield node


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    return [
        list(node.schema().fieldNames())
        for node in iter_plan_nodes(df)
        if node.nodeName() == "Exchange"
    ]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def market(spark, messy_data, configure) -> Market:
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Market.open(spark, messy_data)


def test_skew_join_splits_hot_key_but_plain_join_does_not(spark, configure):
    configure(LARGE_DATA_CONFIG)
    ids_df = spark.range(0, 60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = ids_df.groupBy((F.col("id") % 50_000).alias("key")).count()

    def has_skew_split(joined_df: DataFrame) -> bool:
        aggregated_df = joined_df.groupBy("key").agg(
            F.max("payload").alias("payload"), F.sum("count").alias("count")
        )
        return "skew=true" in get_final_plan(
            aggregated_df.agg(F.max("payload"), F.sum("count"))
        )

    assert has_skew_split(skew_join(skewed_df, lookup_df, "key"))
    assert not has_skew_split(skewed_df.join(lookup_df, "key"))


@pytest.mark.parametrize(
    ("join", "hash_up_to"), [("SortMergeJoin", "0"), ("ShuffledHashJoin", "64m")]
)
def test_segment_joins_split_skewed_device_and_household_keys(
    spark, configure, join, hash_up_to
):
    configure(
        {
            **LARGE_DATA_CONFIG,
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": hash_up_to,
        }
    )
    ids_df = spark.range(0, 30_000, numPartitions=8)
    households = ids_df.selectExpr(
        "if(id % 3 = 0, 'hot home', md5(string(-id))) AS household_id",
        "3 AS household_size",
        "'north' AS home_state",
        "array(md5(string(id)), 'hot device') AS household_members",
    )
    bands = ids_df.selectExpr(
        "if(id = 0, 'hot device', md5(string(id))) AS ifa", "'25-34' AS age_band"
    )
    segments = segment_households(households, bands).agg(
        F.count("*"), F.max("ifa"), F.max("household_id")
    )
    joins = re.findall(r"\w+Join\S*", get_final_plan(segments))
    assert joins == [f"{join}(skew=true)"] * 3
    assert segments.collect()[0][0] == 60_000


def test_segments_scan_each_source_once_with_filters_pushed_down(market):
    scans = re.findall(r"FileScan .*", get_final_plan(market.segments))
    (households_scan,) = (scan for scan in scans if "households.parquet" in scan)
    (ages_scan,) = (scan for scan in scans if "ages.parquet" in scan)
    assert (
        "EqualTo(country,MY)" in households_scan
        and "LessThanOrEqual(household_size,9)" in households_scan
    )
    assert (
        "StringStartsWith(run_date,2021-09)" in ages_scan and "label" not in ages_scan
    )


def test_member_lists_are_never_shuffled_per_member(market, configure):
    configure(LARGE_DATA_CONFIG)
    shuffled = get_shuffled_columns(market.segment_table)
    assert shuffled and not any(
        "household_members" in columns and "ifa" in columns for columns in shuffled
    )
    assert "sha2" not in get_executed_plan(market.segments)


def test_summaries_prune_unused_columns(market):
    def get_read_schema(df: DataFrame) -> str:
        return re.search(r"ReadSchema: (.*)", get_executed_plan(df))[1]

    assert not re.search("device_|mcc|days_seen", get_read_schema(market.networks))
    assert not re.search(
        "device_model|carrier:|connection_brq", get_read_schema(market.handsets)
    )
    assert not re.search(
        "app_bundle|seen_at|loaded_at", get_read_schema(market.app_requests)
    )
    assert get_executed_plan(market.app_requests).count("Exchange") == 1


def test_quality_report_does_not_shuffle_array_or_free_text_columns(spark, messy_data):
    shuffled = {
        column
        for columns in get_shuffled_columns(source_quality_report(spark, messy_data))
        for column in columns
    }
    assert "ifa" in shuffled and not shuffled & {
        "status_quintuples",
        "device_model",
        "app_bundle",
        "state_only",
    }


def test_carrier_share_projection_uses_single_shuffle_for_all_months(spark, messy_data):
    assert len(get_shuffled_columns(project_carrier_shares(spark, messy_data))) == 1


def test_skew_join_accepts_mixed_integer_widths_and_rejects_other_type_mismatches(
    spark,
):
    int_df = spark.range(5).select(F.col("id").cast("int"))
    assert skew_join(int_df, spark.range(9), "id").count() == 5
    with pytest.raises(TypeError, match="id is int on one side and string"):
        skew_join(int_df, int_df.select(F.col("id").cast("string")), "id")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_python_udfs_and_windows_over_ids(
    market, configure, name
):
    configure(LARGE_DATA_CONFIG)
    plan = get_executed_plan(REPORTS[name](market))
    assert not re.search(
        "Broadcast|CartesianProduct|Python|Arrow|SinglePartition", plan
    )
    assert all(
        window.startswith("segment#")
        for window in re.findall(r"windowspecdefinition\((.*)", plan)
    )
    assert ("Window " in plan) == ("WindowGroupLimit" in plan)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_prepared_reports_reuse_partitioning_and_match_sql_without_broadcasts(
    market, messy_data, configure, adaptive
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": adaptive,
        }
    )
    with prepared(market):
        reports = {name: build(market) for name, build in REPORTS.items()}
        assert not any(
            "parquet" in node.nodeName()
            for report in reports.values()
            for node in iter_plan_nodes(report)
        )
        for name in (
            "mobile_carriers",
            "device_vendor_mix",
            "top_app_categories",
            "connection_counts",
            "home_isps",
        ):
            shuffled = get_shuffled_columns(reports[name])
            assert shuffled and not any("ifa" in columns for columns in shuffled)
        for name in ("device_vendor_mix", "no_wifi_reach"):
            assert_matches_sql(REPORTS[name](market), messy_data, name)
        cached_df = market.handsets
    assert not cached_df.storageLevel.useMemory
