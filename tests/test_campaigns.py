"""Tests for control groups, audience exports and media plans."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hearthscope.campaigns import queries
from hearthscope.campaigns.audiences import assign_control_groups, export_audience_lists
from hearthscope.functions.values import OPT_OUT_ID
from hearthscope.sources.stored import StoredTable
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.tables import make_df, write_tables


@pytest.fixture
def segments(spark):
    return spark.range(3007).selectExpr(
        "string(id) AS household_id", "if(id < 14, 'few', 'many') AS segment"
    )


def test_control_group_is_ten_percent_of_each_stratum(spark, messy_data):
    split_df = queries.campaign_control_split(spark, messy_data)
    assert_rows_equal(
        split_df.drop("arm"),
        [row[:2] for row in fetch_sql_rows(messy_data, "household_profile")],
    )
    stratum_counts_df = split_df.groupBy("stratum").agg(
        F.count("*"), F.count_if(split_df.arm == "control")
    )
    for _, n_households, n_control in stratum_counts_df.collect():
        assert abs(n_control - n_households / 10) < 1


def test_split_depends_on_seed_but_not_partitioning_or_duplicates(segments, configure):
    baseline = assign_control_groups(segments).collect()
    assert set(assign_control_groups(segments, seed=1).collect()) != set(baseline)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    assert_rows_equal(
        assign_control_groups(segments.union(segments).repartition(3)), baseline
    )


def test_custom_control_fraction_is_sampled_without_bias(segments):
    control_rows = (
        assign_control_groups(segments, Fraction(3, 8))
        .filter("arm = 'control' AND stratum = 'many'")
        .collect()
    )
    assert abs(len(control_rows) - 2993 * 3 / 8) < 1
    assert sum(int(row.household_id) < 1510 for row in control_rows) == pytest.approx(
        len(control_rows) / 2, rel=0.1
    )


def test_new_export_is_published_only_when_complete(
    spark, tmp_path, stopped_before_commit
):
    rows = [
        ("couples", 1, 0, "a"),
        ("couples", 1, 0, "a"),
        ("couples", 1, 0, ""),
        ("couples", 1, 1, "b"),
    ]
    rows += [("singles", 0, 0, "a")]
    roles_df = make_df(
        spark, "segment string, decision_maker int, has_wifi int, ifa string", rows
    )

    def read_audiences_from_manifest() -> list[tuple]:
        manifest_rows = StoredTable(spark, str(tmp_path / "manifest")).read().collect()
        return [
            (
                *row[:4],
                [device.ifa for device in spark.read.parquet(row.folder).collect()],
            )
            for row in manifest_rows
        ]

    export_audience_lists(roles_df, str(tmp_path))
    with stopped_before_commit("/manifest/"):
        export_audience_lists(roles_df, str(tmp_path), segment="couples", has_wifi=0)
    full_export = [
        ("couples", 1, 0, 1, ["a"]),
        ("couples", 1, 1, 1, ["b"]),
        ("singles", 0, 0, 1, ["a"]),
    ]
    assert_rows_equal(read_audiences_from_manifest(), full_export)
    with stopped_before_commit("/manifest/_commits/0000000003"):
        export_audience_lists(roles_df, str(tmp_path), segment="couples", has_wifi=0)
    assert read_audiences_from_manifest() == []
    export_audience_lists(roles_df, str(tmp_path), segment="couples", has_wifi=0)
    assert_rows_equal(read_audiences_from_manifest(), full_export[:1])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "lists")), [("a", "couples", 1, 0)]
    )


def test_plan_greedily_maximizes_incremental_household_reach(
    spark, messy_rows, messy_data
):
    apps_by_device = defaultdict(set)
    households_by_segment = defaultdict(lambda: defaultdict(set))
    for row in messy_rows["apps"]:
        if (
            row["country"] == "MY"
            and "202104" <= row["data_month"] <= "202106"
            and row["ifa"] not in ("", OPT_OUT_ID)
        ):
            apps_by_device[row["ifa"]] |= {row["app_bundle"]} - {None}
    for _, household_id, _, _, ifa, segment in fetch_sql_rows(
        messy_data, "build_segments"
    ):
        households_by_segment[segment][household_id] |= apps_by_device[ifa]
    expected = []
    for segment, apps_by_household in households_by_segment.items():
        unreached = list(apps_by_household.values())
        for rank in range(1, 21):
            if incremental_reach := Counter(app for apps in unreached for app in apps):
                app = min(
                    incremental_reach, key=lambda name: (-incremental_reach[name], name)
                )
                unreached = [apps for apps in unreached if app not in apps]
                standalone_reach = sum(
                    app in apps for apps in apps_by_household.values()
                )
                cumulative_reach = len(apps_by_household) - len(unreached)
                expected.append(
                    (
                        segment,
                        rank,
                        app,
                        standalone_reach,
                        incremental_reach[app],
                        cumulative_reach,
                        cumulative_reach / len(apps_by_household),
                    )
                )
    assert_rows_equal(queries.plan_app_reach(spark, messy_data), expected)
    assert_rows_equal(
        queries.plan_app_reach(spark, messy_data, n_picks=2),
        [row for row in expected if row[1] <= 2],
    )


def test_plan_is_empty_without_app_usage(spark, tmp_path):
    assert queries.plan_app_reach(spark, write_tables(tmp_path)).collect() == []
