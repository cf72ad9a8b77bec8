"""Tests for the command-line interface."""

import json
import os
from datetime import date

import pytest

from hearthscope import Settings, cli
from hearthscope.catalog import discover_queries
from hearthscope.sources.stored import StoredTable
from tests.comparing import assert_rows_equal
from tests.tables import (
    age,
    deliver,
    affluence_row,
    household,
    record,
    app_usage_row,
    write_tables,
)


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_parses_options_into_settings():
    command = "run --data in --output out --country ID --telco-months 202201,202202 --as-of 2022-03-01 --top-k 0"
    settings = cli.parse_settings(cli.build_parser().parse_args(command.split()))
    assert settings == Settings(
        country="ID",
        telco_months=("202201", "202202"),
        as_of=date(2022, 3, 1),
        top_k=None,
    )


def test_as_of_date_defaults_to_today():
    start_date = date.today()
    settings = cli.parse_settings(
        cli.build_parser().parse_args("run --data in --output out".split())
    )
    assert start_date <= settings.as_of <= date.today()


def test_query_runs_from_stored_segments_without_their_source_tables(spark, tmp_path):
    raw_dir = deliver(
        tmp_path / "raw", households=[household("h", ["a"])], ages=[age("a", "18-24")]
    )
    assert (
        cli.main(["segments", "--data", raw_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    usage_dir = deliver(tmp_path / "usage", telco=[record("a", [("X", "WIFI", 1)])])
    options = [
        "--data",
        usage_dir,
        "--telco-months",
        "202104",
        "--output",
        str(tmp_path / "out"),
    ]
    options += ["--segments", str(tmp_path / "out/segments")]
    for name, expected in [
        ("home_isps", [("singles", "X", 1, 1)]),
        ("singles", [("h", "a")]),
    ]:
        assert cli.main(["query", name, *options]) == 0
        assert_rows_equal(spark.read.parquet(str(tmp_path / "out" / name)), expected)
    assert cli.main(["query", "build_roles", *options]) == 1


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())


def test_segments_and_roles_with_custom_rules_and_source_override(
    spark, tmp_path, capsys
):
    raw_dir = deliver(
        tmp_path / "raw",
        households=[household("h", ["a", "b"])],
        telco=[record("a", [("X", "CELLULAR", 1)])],
        affluence=[affluence_row("a", 1), affluence_row("b", 2)],
    )
    override_dir = deliver(tmp_path / "elsewhere", ages=[age("a", "50+")])
    rule = {
        "name": "seniors",
        "min_size": 1,
        "max_size": 2,
        "bands": ["50+"],
        "scope": "household",
        "priority": 1,
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    options = [
        "--data",
        raw_dir,
        "--output",
        str(tmp_path / "out"),
        "--source",
        f"ages={override_dir}/ages/{{country}}",
    ]

    assert (
        cli.main(["segments", *options, "--rules", str(tmp_path / "rules.json")]) == 0
    )
    assert "seniors" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "roles",
                *options,
                "--telco-months",
                "202104",
                "--affluence-months",
                "202104",
            ]
        )
        == 0
    )
    roles_df = StoredTable(spark, str(tmp_path / "out/roles")).read()
    expected = [("a", "seniors", 0, 0), ("b", "seniors", 0, 1)]
    assert_rows_equal(
        roles_df.select("ifa", "segment", "has_wifi", "decision_maker"), expected
    )


def test_maintenance_commands_write_output_tables(spark, tmp_path):
    flat_dir = write_tables(
        tmp_path / "flat",
        households=[household("h", ["a"])],
        ages=[age("a", "18-24"), age("a", "50+", run_date="2021-10-04")],
        telco=[record("a", [("X", "WIFI", 1)])],
        affluence=[affluence_row("a", 1)],
        apps=[app_usage_row("a", "games", 1)],
    )
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    assert cli.main(["unpack", "--data", flat_dir, "--output", raw_dir]) == 0
    options = [
        "--data",
        raw_dir,
        "--output",
        output_dir,
        "--telco-months",
        "202104",
        "--affluence-months",
        "202104",
    ]
    for command, table, n_rows in [
        ("validate", "validated_households", 1),
        ("snapshots", "households", 1),
        ("backfill", "app_months", 1),
        ("countries", "MY/202109", 1),
        ("segments", "segments", 1),
        ("refresh --new-age-period 2021-10", "segment_changes/2021-10", 2),
        ("export --segment empty_nesters --decision-maker 1", "audiences/lists", 1),
        ("stream daily-usage", "streams/daily-usage/daily_usage", 1),
    ]:
        assert cli.main([*command.split(), *options]) == 0
        assert StoredTable(spark, f"{output_dir}/{table}").read().count() == n_rows


def test_erase_lists_superseded_versions_without_deleting_them(spark, tmp_path, capsys):
    flat_dir = write_tables(
        tmp_path / "flat",
        households=[household("h", ["a", "b"])],
        ages=[age("a", "18-24")],
    )
    store_dir = str(tmp_path / "store")
    assert cli.main(["store", "--data", flat_dir, "--output", store_dir]) == 0
    assert (
        cli.main(
            [
                "erase",
                "--data",
                store_dir,
                "--devices",
                f"{flat_dir}/ages.parquet",
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{store_dir}/households.parquet").select(
            "household_members"
        ),
        [(["b"],)],
    )
    superseded_dirs = (
        capsys.readouterr().out.partition("until you delete:\n")[2].split()
    )
    assert superseded_dirs and all(map(os.path.isdir, superseded_dirs))


def test_query_output_is_written_under_query_name(spark, tmp_path):
    raw_dir = deliver(
        tmp_path / "raw", households=[household("h", ["a"], country="ID")]
    )
    options = ["--data", raw_dir, "--country", "ID", "--output", str(tmp_path)]
    assert cli.main(["query", "eligible_household_count", *options]) == 0
    assert_rows_equal(
        StoredTable(spark, str(tmp_path / "eligible_household_count")).read(), [(1,)]
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [("run", "no folder matches"), ("reports", "no finished table")],
)
def test_missing_input_exits_with_error_message(tmp_path, capsys, command, message):
    assert (
        cli.main([command, "--data", str(tmp_path), "--output", str(tmp_path / "out")])
        == 1
    )
    assert capsys.readouterr().err.startswith(f"hearthscope: {message}")
